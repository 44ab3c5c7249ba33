"""A ledger of paid requests, so that none is made twice.

Tasks ask the provider and save each answer to the shared folder before they ask again. A task that runs
again, or a job that goes on after a stop, reads what its requests have been answered and asks only for
the rest. At most the answers not yet saved when a machine dies are asked for again: with ``save_every``
at 1 that is the one request under way in each task.

Requests are dealt to numbered parts by their key, whatever the number of tasks, and each part has its own
folder: a task lists the folders of its own requests only.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import path_exists

ANSWER_SCHEMA = T.StructType([
    T.StructField("meta_osm_id", T.LongType()),
    T.StructField("copy", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _saved(folder: str) -> list[tuple[int, int]]:
    """The requests that have an answer in a part of the ledger."""
    system, path = _located(folder)
    found = []
    for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if info.base_name.endswith(".json"):
            with system.open_input_stream(info.path) as source:
                found += [(row["meta_osm_id"], row["copy"]) for row in map(json.loads, source.read().decode().splitlines())]
    return found


def _save(folder: str, answers: list[dict]) -> None:
    """Save answers under a name that readers see only once the file is whole."""
    system, path = _located(folder)
    system.create_dir(path)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/_{name}") as out:
        out.write("".join(json.dumps(a) + "\n" for a in answers).encode())
    system.move(f"{path}/_{name}", f"{path}/{name}.json")


def ask_once(requests: DataFrame, request_col: str, fetch: Callable[[str], tuple[int, str]], ledger: str, pause_s: float = 0.1,
             partitions: int = 8, save_every: int = 1) -> DataFrame:
    """Ask ``fetch`` once for every row of ``requests`` that the ledger has no answer for, and return all
    answers as ``meta_osm_id``, ``status``, ``response`` and ``created_at`` (UTC).

    Rows with the same id are requests of their own, told apart by their order. ``fetch`` runs one
    request at a time in each of ``partitions`` tasks and pauses after each, so the overall rate is at
    most ``partitions / pause_s``. If it raises an error the job stops, and what was answered stays."""
    same = Window.partitionBy("meta_osm_id").orderBy("request")
    rows = requests.select(F.col("meta_osm_id").cast("bigint"), F.col(request_col).alias("request")).withColumn("copy", F.row_number().over(same))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("meta_osm_id"), F.lit(partitions)).cast("int")).repartition(partitions, "part")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, set] = {}
        n = 0
        for batch in batches:
            for part, group in batch.groupby("part"):
                folder = f"{ledger}/part={part}"
                if part not in known:
                    known[part] = set(_saved(folder))
                answers: list[dict] = []
                try:
                    for row in group.itertuples():
                        if (row.meta_osm_id, row.copy) in known[part]:
                            continue
                        status, response = fetch(row.request)
                        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
                        answers.append({"meta_osm_id": int(row.meta_osm_id), "copy": int(row.copy), "status": int(status), "response": response, "created_at": now})
                        if len(answers) >= save_every:
                            _save(folder, answers)
                            n += len(answers)
                            answers = []
                        if pause_s:
                            time.sleep(pause_s)
                finally:
                    if answers:
                        _save(folder, answers)
                        n += len(answers)
        yield pd.DataFrame({"asked": [n]})

    rows.mapInPandas(ask, "asked long").agg(F.sum("asked")).collect()
    return read_answers(requests.sparkSession, ledger)


def read_answers(spark: SparkSession, ledger: str) -> DataFrame:
    """All answers of a ledger. One that two runs of a task have both saved counts once."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], ANSWER_SCHEMA).drop("copy")
    answer = F.min(F.struct("created_at", "status", "response")).alias("answer")
    return (spark.read.schema(ANSWER_SCHEMA).option("timestampNTZFormat", _TIME_FORMAT).json(ledger).groupBy("meta_osm_id", "copy").agg(answer)
            .select("meta_osm_id", "answer.status", "answer.response", "answer.created_at"))
