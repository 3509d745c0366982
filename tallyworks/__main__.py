from tallyworks.cli import main

main()
