"""Registry of all recipes, keyed by name."""

import inspect

from tallyworks.recipes import joining, nested, scheduling, selecting, sending

RECIPES = {
    name: recipe
    for module in (selecting, joining, nested, sending, scheduling)
    for name, recipe in vars(module).items()
    if inspect.isfunction(recipe)
    and recipe.__module__ == module.__name__
    and not name.startswith("_")
}
