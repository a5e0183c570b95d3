import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldtally.sources import tables
from coldtally.sources.schemas import STAGE_COLUMNS
from coldtally.sources.tables import SourceError, Tables

MINIMAL_STAGE = {
    "logger": ["S1"],
    "order_code": ["A"],
    "site_id": [7],
    "is_delivered": [True],
}


def file_and_dataframe_tables(spark, tmp_path, columns: dict) -> list[Tables]:
    pq.write_table(pa.table(columns), tmp_path / "shipment_stage.parquet")
    df = spark.createDataFrame(pa.table(columns))
    return [Tables(spark, tmp_path), Tables(spark, frames={"shipment_stage": df})]


def test_missing_optional_columns_are_null_and_extra_columns_are_ignored(
    spark, tmp_path
):
    for source in file_and_dataframe_tables(
        spark, tmp_path, {**MINIMAL_STAGE, "note": ["x"]}
    ):
        stage_df = source["shipment_stage"]
        assert stage_df.columns == STAGE_COLUMNS
        assert tuple(stage_df.first()) == ("A", "S1", 7, *[None] * 7, True)


def test_error_identifies_missing_required_column(spark, tmp_path):
    columns = {
        name: values for name, values in MINIMAL_STAGE.items() if name != "logger"
    }
    for source in file_and_dataframe_tables(spark, tmp_path, columns):
        with pytest.raises(
            SourceError, match="shipment_stage lacks required column.*logger"
        ):
            source["shipment_stage"]


@pytest.mark.parametrize("absent", ["logger", "site_id", "is_delivered"])
def test_error_identifies_file_missing_required_column(spark, tmp_path, absent):
    complete = pa.table(MINIMAL_STAGE)
    table_dir = tmp_path / "shipment_stage.parquet"
    edge_cases = pa.Table.from_pylist([{}, {"site_id": 2**63 - 1}], complete.schema)
    table_dir.mkdir()
    for name, table in {"a": complete, "b": edge_cases, "z": complete}.items():
        pq.write_table(table, table_dir / f"{name}.parquet")
    assert Tables(spark, tmp_path)["shipment_stage"].count() == 4

    pq.write_table(complete.drop_columns(absent), table_dir / "m.parquet")
    with pytest.raises(
        SourceError, match=f"lacks required column {absent} in .*/m.parquet"
    ):
        Tables(spark, tmp_path)["shipment_stage"]


def test_required_column_can_be_partition_column(spark, tmp_path):
    for _ in range(2):
        pq.write_to_dataset(
            pa.table(MINIMAL_STAGE), tmp_path / "shipment_stage.parquet", ["site_id"]
        )
    assert Tables(spark, tmp_path)["shipment_stage"].first().site_id == 7


def test_error_identifies_missing_table(spark):
    with pytest.raises(SourceError, match="label_rules was not supplied"):
        Tables(spark)["label_rules"]


def test_collecting_settings_enforces_row_limit(spark, empty, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SETTINGS_ROWS", 3)
    with pytest.raises(SourceError, match="more than 3"):
        Tables(spark, empty).settings("label_rules")
