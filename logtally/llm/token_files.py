"""Token counts of documents in flat token files that have no index.

A token file is only a row of ids, with one id after each document. Files are read in blocks of equal size; each
block is searched for the end ids at once, and a prefix scan over the blocks carries on documents that cross them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a block: a multiple of every id width.
BLOCK = 8 << 20


def scan_token_files(spark: SparkSession, path: str, end: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document of the token files in a folder.

    Ids are little-endian and `width` bytes wide. `document` counts from 0 in each file, `start` is its first token,
    and n_tokens leaves out the end id. Tokens after the last end id are a document that has not `ended`. An end id
    right after another is an empty document; empty files have no documents. A file whose size is no multiple of
    `width` is an error.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    blocks = listed.select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {block}L)")).alias("at")).repartition("path", "at")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, length, at in zip(batch["path"], batch["length"], batch["at"]):
                if length % width:
                    raise ValueError(f"{name} has {length} bytes, which are no whole ids of {width} bytes")
                store, inner = fs.FileSystem.from_uri(name.replace("file:/", "file:///", 1) if name.startswith("file:/") and not name.startswith("file://") else name)
                with store.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(min(block, length - at), at), f"<u{width}")
                yield pd.DataFrame({"path": [name], "at": [at], "tokens": [length // width], "ends": [np.flatnonzero(ids == end) + at // width]})

    found = blocks.mapInPandas(search, "path string, at long, tokens long, ends array<long>").checkpoint()
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "at", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "path", "at", (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("opened"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    is_last = F.col("at") + block >= F.col("tokens") * width
    stitched = found.join(carried, ["path", "at"]).withColumn(
        "starts", F.concat(F.array("opened"), F.transform("ends", lambda e: e + 1))
    )
    ended = F.transform("ends", lambda e, i: F.struct((F.col("earlier") + i).alias("document"), F.get("starts", i).alias("start"), (e - F.get("starts", i)).alias("n_tokens"), F.lit(True).alias("ended")))
    rest = F.element_at("starts", -1)
    tail = F.struct((F.col("earlier") + F.size("ends")).alias("document"), rest.alias("start"), (F.col("tokens") - rest).alias("n_tokens"), F.lit(False).alias("ended"))
    all_found = F.when(is_last & (rest < F.col("tokens")), F.concat(ended, F.array(tail))).otherwise(ended)
    return stitched.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.inline(all_found))
