"""Typing and labelling of silver columns, and rule names for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from takeover_watch.config import RULE_NAMES


def strict_boolean(col: Column) -> Column:
    """True for exactly ``true``, False for exactly ``false``, NULL otherwise (``TRUE`` too)."""
    return F.when(col == "true", F.lit(True)).when(col == "false", F.lit(False))


def label_error(col: Column, labels: Mapping[str, str]) -> Column:
    """Label of a known code; any other code, and NULL, become NULL."""
    out = None
    for code, label in labels.items():
        out = (F.when(col == code, F.lit(label)) if out is None
               else out.when(col == code, F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")


def label_feature(col: Column, labels: Mapping[str, str]) -> Column:
    """Label of a known value; any other value passes through unchanged."""
    out = col
    for value, label in labels.items():
        out = F.when(col == value, F.lit(label)).otherwise(out)
    return out


def rules_fired(*fired: Column) -> Column:
    """Array of the rule names whose condition is true, in the standard rule order."""
    named = [F.when(cond, F.lit(name)) for name, cond in zip(RULE_NAMES, fired)]
    return F.array_compact(F.array(*named))
