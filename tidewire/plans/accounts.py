"""Reports on accounts: who is listened to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import html
from tidewire.functions import text as tx
from tidewire.functions.arrays import explode_elements
from tidewire.operators.influence import rank_accounts
from tidewire.plans import archive
from tidewire.sources.tables import read_table


def account_links(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Who points to whom (``source``, ``target``): authors to those they mention, and repliers to the page's author.

    ``posts`` has ``usertag`` and ``post``, ``pages`` has ``html``.  Accounts
    keep their ``@`` and are in lower case; links repeat as often as they occur.
    """
    mentioned = explode_elements(posts, tx.mentions(F.col("post")), "target", [F.col("usertag").alias("source")])
    replied = explode_elements(pages, html.reply_handles(F.col("html")), "source", [html.page_handle(F.col("html")).alias("target")])
    return mentioned.unionByName(replied).select(*(tx.lower_ascii(F.col(c)).alias(c) for c in ("source", "target")))


def rank_influential_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every account that mentions or replies, or is mentioned or replied to, with its rank among them."""
    return rank_accounts(account_links(archive.archive(spark, base), read_table(spark, base, "timeline_pages", spread=True)))
