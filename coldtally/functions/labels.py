"""Classify equipment, thermal type and transport mode using an ordered table of prefix rules."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.functions.text import default_if_empty, trim_whitespace
from coldtally.vocabulary import OTHER_EQUIPMENT

#: The stage column that each kind of rule reads.
RULE_INPUTS = {
    "equipment": "logger",
    "thermal": "thermal_range",
    "mode": "transport_mode",
}

#: Stage columns required to derive each label, in addition to the order/logger pair.
LABEL_INPUTS = {
    "equipment": ["declared_equipment"],
    "mode_label": ["transport_mode"],
    "thermal_type": ["thermal_range"],
}

_RULE_KINDS = {
    "equipment": "equipment",
    "mode_label": "mode",
    "thermal_type": "thermal",
}


class LabelRule(NamedTuple):
    """A rule that assigns ``label`` to values of this ``kind`` starting with ``prefix``."""

    rule_id: int
    kind: str
    prefix: str
    label: str


def normalize_rule_input(col_name: str) -> Column:
    """Trim and uppercase a column for rule matching."""
    return F.upper(trim_whitespace(col_name))


class LabelRules:
    """Compiles the rules into column expressions, avoiding a join or shuffle.

    Input columns must already be normalized with ``normalize_rule_input``. Normalizing once per
    rule makes the generated code too long for the JVM to compile, and three times slower.
    """

    def __init__(self, rules: Iterable[LabelRule]):
        self._rules = sorted(rules)

    def _first_match(
        self, kind: str, col_name: str, field: str, default: str | None
    ) -> Column:
        case_expr = F.when(F.lit(False), None)
        for rule in self._rules:
            if rule.kind == kind:
                case_expr = case_expr.when(
                    F.col(col_name).startswith(rule.prefix), getattr(rule, field)
                )
        return case_expr.otherwise(default)

    def rule_id(self, kind: str, col_name: str) -> Column:
        """Return the ID of the first rule whose prefix matches, or null if none does."""
        return self._first_match(kind, col_name, "rule_id", None).cast("bigint")

    def label(self, kind: str, col_name: str) -> Column:
        """Return the first matching label, defaulting to ``Outros`` for equipment, else empty."""
        default = OTHER_EQUIPMENT if kind == "equipment" else ""
        return self._first_match(kind, col_name, "label", default)

    def labelled(self, df: DataFrame, label_cols: Iterable[str]) -> DataFrame:
        """Add label columns to order/logger pairs. Declared equipment overrides the rules."""
        kinds = {name: _RULE_KINDS[name] for name in label_cols}
        labels = {name: self.label(kind, name) for name, kind in kinds.items()}
        inputs = {
            name: normalize_rule_input(RULE_INPUTS[kind])
            for name, kind in kinds.items()
        }
        if "equipment" in labels:
            inputs["equipment"] = F.upper("logger_key")
            labels["equipment"] = default_if_empty(
                "declared_equipment", labels["equipment"]
            )
        return df.withColumns(inputs).withColumns(labels)
