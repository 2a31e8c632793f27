"""The history of every posting: each state it had, and the runs between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.schemas import POSTING_VALUE_COLUMNS


def posting_history(postings: DataFrame, winners: DataFrame) -> DataFrame:
    """Versions of each posting, from its stored row and its winning record in every run (``runs.run_winners``).

    A state that equals the one before it in all values is no new version; values
    that change and change back give three. ``valid_from`` is the run that brought
    a version, NULL for the stored row, and ``valid_to`` the run that ended it. A
    run without the posting ends nothing. One code has at most one state per run,
    so the states of a code are few, and one shuffle brings them together.
    """
    state = F.struct(*POSTING_VALUE_COLUMNS).alias("state")
    states = (postings.select("codigo_vacante", F.lit(None).cast("bigint").alias("valid_from"), state)
              .unionByName(winners.select("codigo_vacante", F.col("run_id").alias("valid_from"), state)))
    in_order = Window.partitionBy("codigo_vacante").orderBy(F.col("valid_from").asc_nulls_first())
    # A digest stands in for the state before, so that no text is held twice.
    digest = F.sha2(F.to_json("state", {"ignoreNullFields": "false"}), 256)
    changed = (states.withColumn("_digest", digest).withColumn("_before", F.lag("_digest").over(in_order))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("_digest"))))
    return changed.select("codigo_vacante", F.row_number().over(in_order).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"), "state.*")
