"""Compute connected components over integer ids, contracting each partition locally before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemart.operators.components import connected_components
from lakemart.session import checkpoint, checkpoint_and_count

LINKS_SCHEMA = "one long, other long"


def find_connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each id in ``links`` to the smallest id in its connected component, omitting ids that map to themselves.

    Each task first contracts about ``links_per_task`` links into star graphs. If more than one task is needed,
    their results are merged by distributed star contraction, which requires shuffles.
    """
    links, link_count = checkpoint_and_count(
        links.toDF("one", "other").filter("one != other")
    )
    task_count = max(math.ceil(link_count / links_per_task), 1)
    star_links = checkpoint(
        links.coalesce(task_count).mapInArrow(_contract_links, LINKS_SCHEMA)
    )
    return (
        star_links
        if task_count == 1
        else connected_components(star_links).filter("node != smallest")
    )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract links into star graphs by repeatedly hooking roots to their smallest neighbor and compressing paths."""
    links = np.hstack(
        [np.zeros((2, 0), np.int64), *[np.array(batch.columns) for batch in batches]]
    )
    ids, endpoints = np.unique(links, return_inverse=True)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = ids != ids[parent]
    yield pa.record_batch({"one": ids[is_non_root], "other": ids[parent[is_non_root]]})
