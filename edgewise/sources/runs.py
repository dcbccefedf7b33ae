"""The journal of a job's stage folder: which run its stages belong to, and whether that run finished.

A job that stores stages may be stopped and started again. Only the stages of a stopped run with the same
parameters and the same input files may be reused: those of a finished run answer an earlier question.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_ENTRY = "run int, parameters string, finished boolean"


def _note(spark: SparkSession, journal: str, run: int, parameters: str, finished: bool) -> None:
    spark.createDataFrame([(run, parameters, finished)], _ENTRY).coalesce(1).write.mode("append").json(journal)


def input_version(spark: SparkSession, path: str) -> str:
    """A short text that changes when any file of an input is added, removed, resized or rewritten.

    Spark lists the files on the executors and reads none of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    facts = files.select("length", F.xxhash64("path", "length", "modificationTime").alias("file"))
    n, size, files_hash = facts.agg(F.count("file"), F.sum("length"), F.bit_xor("file")).first()
    return f"{n} files, {size or 0} bytes, {files_hash or 0:x}"


def resume_or_start(spark: SparkSession, journal: str, input: str, **parameters) -> tuple[int, str]:
    """The number of the run that may use the stages, and its parameters as text.

    A stopped run is resumed if the parameters and the files at ``input`` are the same, and fails with
    ``ValueError`` if they differ. After a finished run, or in a new folder, the next number is taken.
    """
    parameters |= {"input": input, "input_version": input_version(spark, input)}
    wanted = json.dumps(parameters, sort_keys=True)
    try:
        entries = spark.read.schema(_ENTRY).json(journal).collect()  # two small rows for each run
    except AnalysisException:
        entries = []
    last = max((e["run"] for e in entries), default=0)
    if last and not any(e["finished"] for e in entries if e["run"] == last):
        stored = next(e["parameters"] for e in entries if e["run"] == last)
        if stored != wanted:
            raise ValueError(
                f"{journal} belongs to a stopped run with other parameters or input: {stored}, not {wanted}. "
                "Finish that run, or name another folder"
            )
        return last, wanted
    _note(spark, journal, last + 1, wanted, False)
    return last + 1, wanted


def finish(spark: SparkSession, journal: str, run: int, parameters: str) -> None:
    """Mark a run as finished, so that the next one starts afresh."""
    _note(spark, journal, run, parameters, True)
