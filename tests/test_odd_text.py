"""Identifiers with line breaks, accents beyond Latin script, and streams over a table of several files."""

from pyspark.sql import functions as F

from horaria.functions import text
from horaria.schemas import TIME_ENTRIES
from horaria.streaming import jobs


def test_accents_of_every_script():
    source, base = text._accent_table()
    found = dict(zip(source, base))
    assert [found[x] for x in "éἈが"] == ["e", "Α", "か"]


def test_stream_reads_a_folder_of_files(spark, workdir):
    rows = spark.range(40).select(*[F.col("id").cast(field.dataType).alias(field.name) if field.name == "entry_id"
                                    else F.lit(None).cast(field.dataType).alias(field.name) for field in TIME_ENTRIES])
    rows.repartition(4).write.parquet(f"{workdir}/time_entries.parquet")
    stream = jobs.entry_stream(spark, f"{workdir}/time_entries.parque[t]")
    run = jobs.start_dedup(stream, f"{workdir}/checkpoint", f"{workdir}/out")
    assert jobs.run_to_end(run, spark, TIME_ENTRIES).count() == 40
