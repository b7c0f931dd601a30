from takeover_watch.operators.gold import gold_from_silver
from takeover_watch.plans import layers as L
from takeover_watch.schemas import GOLD_COLUMNS
from takeover_watch.sources.tables import read_table
from takeover_watch.streaming import features
from takeover_watch.workspace import new_run_folder
from tests.helpers import  spark_rows


def _in_files(spark, table, parts, path):
    """A stream of the table that brings each of the parts in a micro-batch of its own."""
    for part in parts:
        table.where(part).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_repeated_feature_batches_count_once(spark, small, tmp_path):
    silver = read_table(spark, small, "login_access_silver")
    names = L.unique_layers(new_run_folder(spark, "features"))
    L.create_gold(spark, names)
    run = features.features_batch(str(tmp_path), names.gold)
    for batch_id, part in ((0, "IMEI < '8'"), (1, "IMEI >= '8'"), (1, "IMEI >= '8'"), (2, "IMEI IS NULL"), (2, "IMEI IS NULL")):
        run(silver.where(part), batch_id)
    assert spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)) == spark_rows(gold_from_silver(silver))
