"""Enrich rows with text from a caller-supplied generator, one Arrow batch at a time.

The generator is any Python callable ``prompt -> text`` (for example a client of a hosted
text model). Calls run inside Spark tasks; the number of partitions and the threads per task
bound how many calls are in flight at once. A failing call is recorded on its row and never
aborts the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bedcast.operators.recommend import plan_text

CALLS_PER_TASK = 2


def enrich_with_generator(df: DataFrame, generator=None, max_concurrent_calls: int = 8,
                          prompt_col: str = "prompt") -> DataFrame:
    """Add ``llm_feedback`` and ``feedback_error`` for every row of ``df``.

    Without a generator, the feedback is the row's response plan (needs ``excess`` and
    ``capacity`` columns), computed as a column expression with no Python round trip.
    """
    if generator is None:
        return df.select("*", plan_text(F.col("excess"), F.col("capacity")).alias("llm_feedback"),
                         F.lit(None).cast("string").alias("feedback_error"))

    threads = max(1, min(CALLS_PER_TASK, max_concurrent_calls))
    slots = max(1, max_concurrent_calls // threads)
    schema = StructType(df.schema.fields + [StructField("llm_feedback", StringType()),
                                            StructField("feedback_error", StringType())])

    def call(prompt):
        try:
            return generator(prompt), None
        except Exception as exc:  # the failure is data: recorded on the row
            return None, f"{type(exc).__name__}: {exc}"

    def run(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(call, pdf[prompt_col].tolist()))
                pdf = pdf.copy()
                pdf["llm_feedback"] = [r[0] for r in results]
                pdf["feedback_error"] = [r[1] for r in results]
                yield pdf

    return df.repartition(slots).mapInPandas(run, schema)
