"""Who is listened to: accounts ranked by the accounts that point to them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.session import cut_lineage

FOLLOWED = 0.85  # share of a rank that is handed on along links; the rest is dealt to all accounts alike
PART = 1_000_000  # links of one account that a task handles at a time


def rank_accounts(links: DataFrame, precision: float = 0.001) -> DataFrame:
    """``account``, ``rank`` and ``pointed_by`` of every account in ``links`` (``source`` points to ``target``).

    A rank is what an account is handed by those that point to it, each of
    which divides its own rank evenly; accounts that point to none divide
    theirs among all.  Ranks add up to 1, and each is within ``precision``
    (relative) of its exact value.  Repeated links count once; links to
    oneself and those without a source or target do not count.

    Only ranks are shuffled between passes: the links stay where their source
    is, those of an account with very many in several parts.
    """
    spark = links.sparkSession
    links = cut_lineage(links.where("source != '' and target != '' and source != target").select("source", "target").distinct())
    out = links.groupBy("source").agg(F.count("*").alias("out"))
    pointed = links.groupBy("target").agg(F.count("*").alias("pointed_by"))
    accounts = out.join(pointed, out["source"] == pointed["target"], "full").select(
        F.coalesce("source", "target").alias("account"), F.coalesce("out", F.lit(0)).alias("out"), F.coalesce("pointed_by", F.lit(0)).alias("pointed_by")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    accounts = cut_lineage(accounts.withColumn("parts", F.ceil(F.col("out") / PART)).repartition(tasks, "account"))
    part = F.pmod(F.xxhash64("target"), "parts").alias("part")
    placed = links.join(accounts.where("out > 0").select(F.col("account").alias("source"), "parts"), "source").select("source", part, "target")
    placed = cut_lineage(placed.repartition(tasks, "source", "part"))

    n = accounts.count()
    ranks = accounts.select("account", "out", "parts", F.lit(1.0 / max(n, 1)).alias("rank"), F.lit(0.0).alias("change"))
    while n:
        idle = ranks.agg(F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0))).first()[0]
        shares = ranks.where("out > 0").select(F.col("account").alias("source"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), (F.col("rank") / F.col("out")).alias("share"))
        handed = placed.join(shares, ["source", "part"]).groupBy(F.col("target").alias("account")).agg(F.sum("share").alias("handed"))
        new = (1 - FOLLOWED) / n + FOLLOWED * (F.coalesce("handed", F.lit(0.0)) + idle / n)
        ranks = ranks.join(handed, "account", "left").select("account", "out", "parts", new.alias("rank"), F.abs(new - F.col("rank")).alias("change"))
        ranks = cut_lineage(ranks)
        change, least, most = ranks.agg(F.sum("change"), F.min("rank"), F.max(F.col("change") / F.col("rank"))).first()
        # Each further pass changes a rank by at most the share ``most``, and all ranks together by FOLLOWED times as
        # much as the one before.  After ``left`` passes, what still follows is below half the precision for any rank.
        left = math.log(max(change / ((1 - FOLLOWED) * precision / 2 * least), 1)) / -math.log(FOLLOWED)
        if left * most <= precision / 2:
            break
    return accounts.join(ranks.select("account", "rank"), "account").select("account", "rank", "pointed_by")
