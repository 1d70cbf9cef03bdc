"""Registry of report functions by name, used by the CLI."""

import inspect

from ledgerlens.queries import (
    customers,
    evaluation,
    insights,
    modelling,
    reviews,
    scoring,
    transactions,
)

REPORTS = {
    name: function
    for module in (
        transactions,
        customers,
        modelling,
        evaluation,
        scoring,
        reviews,
        insights,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
