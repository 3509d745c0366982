"""Send updates to the page service and record each attempt in a ledger."""
