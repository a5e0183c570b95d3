from coldtally.functions.labels import LabelRules, LabelRule, normalize_rule_input
from coldtally.operators.grouping import create_literal_df

RULES = LabelRules(
    [
        LabelRule(9, "equipment", "ARS", "never reached"),
        LabelRule(2, "equipment", "AR", "Ares"),
        LabelRule(3, "thermal", "+2 A +8", "Refrigerado"),
        LabelRule(4, "thermal", "%", "odd"),
        LabelRule(5, "mode", "AÉREO", "MultiModal"),
    ]
)


def evaluate_labels(spark, build_expr, kind: str, values: list) -> list:
    df = create_literal_df(spark, [(value,) for value in values], "value string")
    normalized = df.select(normalize_rule_input("value").alias("text"))
    return [row[0] for row in normalized.select(build_expr(kind, "text")).collect()]


def test_lowest_rule_id_takes_precedence_over_longest_prefix(spark):
    serials = ["ARS1", "\tar1 ", "ZT1", None]
    assert evaluate_labels(spark, RULES.rule_id, "equipment", serials) == [
        2,
        2,
        None,
        None,
    ]
    labels = evaluate_labels(spark, RULES.label, "equipment", serials)
    assert labels == ["Ares", "Ares", "Outros", "Outros"]


def test_prefixes_match_literally(spark):
    labels = evaluate_labels(
        spark, RULES.label, "thermal", ["+2 a +8 °C", "22 A 8", "%x", "x"]
    )
    assert labels == ["Refrigerado", "", "odd", ""]


def test_matching_is_accent_sensitive_without_unicode_normalization(spark):
    modes = ["aéreo", "aereo", "ae\N{COMBINING ACUTE ACCENT}reo"]
    assert evaluate_labels(spark, RULES.label, "mode", modes) == ["MultiModal", "", ""]


def test_declared_equipment_takes_precedence_unless_empty(spark):
    data = [("AR1", "Syos"), ("AR1", ""), ("AR1", None), ("AR1", " ")]
    df = create_literal_df(spark, data, "logger_key string, declared_equipment string")
    labels = [row.equipment for row in RULES.labelled(df, ["equipment"]).collect()]
    assert labels == ["Syos", "Ares", "Ares", " "]


def test_empty_rule_set_returns_defaults(spark):
    assert evaluate_labels(spark, LabelRules([]).label, "equipment", ["AR1"]) == [
        "Outros"
    ]
    assert evaluate_labels(spark, LabelRules([]).rule_id, "mode", ["RODO"]) == [None]
