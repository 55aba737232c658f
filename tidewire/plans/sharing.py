"""What leaves the archive: one table of all posts, a copy without names, and the size of each side."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import text as tx
from tidewire.operators import scoring
from tidewire.plans import archive, collection, exports, messages
from tidewire.session import job_folder
from tidewire.sources.sinks import fresh_folder

SOURCES = ("archive", "message", "export", "page")


def estimate_public_stance(spark: SparkSession, base: str) -> DataFrame:
    """The share of authors on side ``I`` per calendar month of post time (UTC), with a 95 % margin.

    Each author has one vote a month, the share of their posts that the stance
    weights take for ``I``, so that those who post a lot do not count for more.
    """
    posts = archive.deduplicated(spark, base).withColumn("at", tx.parse_post_time(F.col("time_date")))
    posts = posts.where(F.col("usertag").isNotNull() & F.col("post").isNotNull() & F.col("at").isNotNull())
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86_400).cast("int")), "month")
    scored = scoring.score_text(posts.select("usertag", "post", month.alias("month")), archive.weights(spark, base), "post", [])
    votes = scored.groupBy("month", "usertag").agg(F.avg("prediction").alias("vote"))
    margin = F.when(F.count("*") > 1, 1.96 * F.stddev_samp("vote") / F.sqrt(F.count("*")))
    return votes.groupBy("month").agg(F.count("*").alias("authors"), F.avg("vote").alias("i_share"), margin.alias("margin"))


def unify_posts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each post of the archive, the topics, the CSV exports and the stored pages once, with how often each source has it.

    Posts are the same if author, text and post time are.  The label is ``P``
    or ``I`` if the sources agree on one of them.  The result is written as a
    table to ``out`` and returned from there.
    """
    records = messages.parse_post_messages(spark, base).where(~F.col("corrupt")).dropDuplicates(messages.RECORD_KEY)
    rows = {
        "archive": archive.archive(spark, base).select("usertag", F.col("post").alias("text"), tx.parse_post_time(F.col("time_date")).alias("posted_at"), "label"),
        "message": records.select("usertag", "text", F.col("time_date").alias("posted_at"), "label"),
        "export": exports.read_export_skip_bad(spark, base).select("usertag", F.col("post").alias("text"), tx.parse_post_time(F.col("time_date")).alias("posted_at"), "label"),
        "page": collection.extract_page_posts(spark, base).select("usertag", F.col("post").alias("text"), tx.parse_post_time(F.col("time_date")).alias("posted_at"), F.lit(None).cast("string").alias("label")),
    }
    first, *others = (rows[name].withColumn("source", F.lit(name)) for name in SOURCES)
    for other in others:
        first = first.unionByName(other)
    side = F.when(F.col("label").isin(*archive.STANCE_CLASSES), F.col("label"))
    label = F.when(F.min(side) == F.max(side), F.min(side)).alias("label")
    counts = [F.count_if(F.col("source") == name).alias(f"{name}_rows") for name in SOURCES]
    posts = first.where("text != ''").groupBy("usertag", "text", "posted_at").agg(label, *counts)
    folder = out or f"{fresh_folder(job_folder(spark, 'unify_posts', base))}/posts"
    posts.write.parquet(folder)
    return spark.read.parquet(folder)


def account_code(account: Column, secret: str) -> Column:
    """A code for an account that only holders of ``secret`` can work out from its name.

    The account is hashed twice, each time after a key made from the secret.
    """
    inner, outer = (hashlib.sha256(f"{part}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), tx.lower_ascii(account)), 256)), 256)


def pseudonymise_archive(spark: SparkSession, base: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """A copy of the deduplicated archive that can be shared: accounts as codes, links as ``[link]``, all else as it was.

    An account (a handle without its ``@``, in any case) has the same code as
    an author and in texts, in every run with the same ``secret``, by default
    the setting ``spark.tidewire.secret``.  The copy is written to ``out`` and
    holds neither the secret nor a list of codes.
    """
    secret = secret or spark.conf.get("spark.tidewire.secret")
    patterns = {name: pattern for name, pattern, _ in tx.CLEANING_RULES}
    linked = F.regexp_replace("post", patterns["urls"], "[link]")
    mentions = F.transform(F.regexp_extract_all("linked", F.lit(patterns["mentions"]), 0), lambda m: F.concat(F.lit("@"), account_code(F.substr(m, F.lit(2)), secret)))
    between = F.split("linked", patterns["mentions"], -1)
    posts = archive.deduplicated(spark, base).withColumn("linked", linked)
    posts = posts.withColumn("post", F.array_join(F.flatten(F.zip_with(between, mentions, lambda text, code: F.array(text, F.coalesce(code, F.lit(""))))), ""))
    copy = posts.select("doc_id", account_code(F.regexp_replace("usertag", "^@", ""), secret).alias("author"), "post", "time_date", "label")
    folder = out or f"{fresh_folder(job_folder(spark, 'pseudonymise_archive', base))}/posts"
    copy.write.parquet(folder)
    return spark.read.parquet(folder)
