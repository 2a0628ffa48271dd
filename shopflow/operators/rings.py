"""Account and device rings: connected components of the device-account graph.

Nodes are devices and accounts; every log row naming both links them.  A
ring is a connected component, labelled by its smallest device id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.session import materialize

DEVICE, ACCOUNT = "0", "1"


def device_account_edges(*tables: DataFrame) -> DataFrame:
    """Distinct (mid, uid) pairs with both present, from any tables having those columns."""
    parts = [t.select("mid", "uid").dropna() for t in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def account_device_rings(edges: DataFrame) -> DataFrame:
    """Ring of every account: smallest device id of its component and the component's sizes."""
    # The prefix keeps devices and accounts apart and makes every device smaller than any account.
    nodes = connected_components(edges.select(F.concat(F.lit(DEVICE), "mid"), F.concat(F.lit(ACCOUNT), "uid")))
    members = materialize(nodes.select(
        F.substring("component", 2, 2**31 - 1).alias("ring_id"), F.substring("node", 2, 2**31 - 1).alias("uid"),
        F.col("node").startswith(ACCOUNT).alias("is_account")), "ring-members")
    sizes = members.groupBy("ring_id").agg(
        F.count_if(~F.col("is_account")).alias("ring_devices"), F.count_if("is_account").alias("ring_accounts"))
    return members.where("is_account").join(sizes, "ring_id").select("uid", "ring_id", "ring_devices", "ring_accounts")
