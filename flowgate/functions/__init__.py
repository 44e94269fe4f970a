"""Named checks and field functions that a spec can refer to."""

from flowgate.functions.field_functions import field_function, register_function
from flowgate.functions.rules import Rule, column_rule, get_rule, lookup_rule, register_lookup_rule, register_rule, register_unique_rule, unique_rule

__all__ = [
    "Rule",
    "column_rule",
    "lookup_rule",
    "field_function",
    "get_rule",
    "register_function",
    "register_lookup_rule",
    "register_rule",
    "register_unique_rule",
    "unique_rule",
]
