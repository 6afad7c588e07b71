"""Two-level capture index: sorted CDXJ lines in compressed blocks, with a sparse block directory.

Lines are range-partitioned into shards. Each shard has a directory with the first key and byte range of each
block. A lookup is routed to the matching shards, binary-searches the directory, then reads and searches only the
candidate blocks. A single key can span shards, so a frequently captured URL is spread across many tasks.

Keys start with the reversed host, so all lines for a URL, a path or a whole domain share a prefix.
Every lookup is therefore a prefix search.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.llm.warc.files import StorageFolder, read_member
from tillbook.storage import join_path, literal_path, qualify_path

LINES_PER_BLOCK = 1000

Scope = Literal["url", "prefix", "domain"]

# A space terminates the key in each line and sorts before every valid key character.
_KEY_TERMINATOR = " "
_SHARD_MANIFEST = "shards.parquet"
_SHARD_SCHEMA = "blocks string, directory string, first_key string, last_key string"
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(?<host>[^/?#]*?)(?<port>:\d+)?(?<path>/[^?#]*)?(?:\?(?<query>[^#]*))?(?:#|\z)"
)


def url_key(url: ColumnOrName) -> Column:
    """Convert a URL to a SURT-style key that sorts a site's pages together: `com,example,blog)/path?a=1&b=2`.

    Ignores case, scheme, user info, a leading `www`, default ports, query parameter order and fragments.
    """
    normalized = F.regexp_replace(F.lower(F.trim(url)), r"[\x00-\x20\x7f]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def write_index(
    captures: DataFrame,
    location: str,
    timestamp: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Index rows that have `url`, `file` and `offset`. The shard manifest is written last and commits the index."""
    uri = qualify_path(captures.sparkSession, location)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        folder = StorageFolder(uri)
        entries = []
        if not (block := list(islice(rows, lines_per_block))):
            return
        with folder.create(".cdxj.gz") as blocks:
            while block:
                lines = "".join(
                    f"{key} {timestamp} {capture}\n" for key, capture in block
                )
                entries.append([block[0][0], *blocks.append(lines.encode())])
                last_key, block = block[-1][0], list(islice(rows, lines_per_block))
        with folder.create(".directory.json.gz") as directory:
            directory.append(json.dumps(entries).encode())
        shard = {
            "blocks": blocks.name,
            "directory": directory.name,
            "first_key": entries[0][0],
            "last_key": last_key,
        }
        yield pa.RecordBatch.from_pylist([shard])

    sort_keys = ["key", "file", "offset"]
    lines = captures.select(
        url_key("url").alias("key"),
        F.to_json(F.struct("*")).alias("capture"),
        "file",
        "offset",
    )
    lines = (
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key", "capture")
    )
    lines.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        join_path(location, _SHARD_MANIFEST)
    )


def _line_prefixes(url: ColumnOrName, scope: Scope) -> Column:
    """Return the index line prefixes that match a URL at the given scope."""
    if scope not in get_args(Scope):
        raise ValueError(f"the scope must be one of {get_args(Scope)}")
    if scope == "domain":
        host = F.regexp_extract(url_key(url), r"^(.*?)(?::\d+)?\)/", 1)
        # In a key, the host is followed by a path, a subdomain or a port.
        return F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "),:"))
    return F.array(
        F.concat(url_key(url), F.lit(_KEY_TERMINATOR if scope == "url" else ""))
    )


def _prefix_range(prefix: str, sorted_values: Sequence[str]) -> slice:
    """Return the slice of values that start with `prefix`, or an empty slice at its insertion point."""
    truncate = itemgetter(slice(len(prefix)))
    return slice(
        bisect_left(sorted_values, prefix),
        bisect_right(sorted_values, prefix, key=truncate),
    )


def _drop_nested_prefixes(prefixes: Iterable[str]) -> Iterator[str]:
    """Yield the sorted prefixes, skipping any that extend an earlier one and so would match its lines again."""
    previous = None
    for prefix in prefixes:
        if previous is None or not prefix.startswith(previous):
            previous = prefix
            yield prefix


def _search_shard(
    folder: StorageFolder, blocks: str, directory: str, prefixes: Iterable[str]
) -> Iterator[str]:
    """Yield the captures whose lines start with any of the sorted prefixes, reading each block at most once."""
    with folder.open(directory) as file:
        entries = json.loads(gzip.decompress(file.read()))
    first_keys = [entry[0] + _KEY_TERMINATOR for entry in entries]
    cached_block = None
    lines = []
    with folder.open(blocks) as file:
        for prefix in _drop_nested_prefixes(prefixes):
            block_range = _prefix_range(prefix, first_keys)
            for block in range(max(block_range.start - 1, 0), block_range.stop):
                if block != cached_block:
                    cached_block, lines = (
                        block,
                        read_member(file, *entries[block][1:])
                        .decode()
                        .split("\n")[:-1],
                    )
                for line in lines[_prefix_range(prefix, lines)]:
                    yield line.split(" ", 2)[2]


def search_index(
    urls: DataFrame, location: str, schema: str, scope: Scope = "url"
) -> DataFrame:
    """Return the indexed rows within the `scope` of any `url`, parsed with `schema`. Each row is returned once."""
    spark = urls.sparkSession
    uri = qualify_path(spark, location)
    # Safe to collect: there is at most one shard per shuffle partition of the job that wrote the index.
    manifest = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(literal_path(join_path(location, _SHARD_MANIFEST)))
        .collect()
    )
    shards = sorted(map(tuple, manifest), key=itemgetter(2, 3))
    first_keys = [shard[2] + _KEY_TERMINATOR for shard in shards]
    last_keys = [shard[3] + _KEY_TERMINATOR for shard in shards]

    @F.arrow_udf("array<int>")
    def find_shards(prefixes: pa.Array) -> pa.Array:
        shard_ranges = (
            range(
                bisect_left(last_keys, prefix), _prefix_range(prefix, first_keys).stop
            )
            for prefix in prefixes.to_pylist()
        )
        return pa.array(map(list, shard_ranges), pa.list_(pa.int32()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            matches = _search_shard(
                StorageFolder(uri), *shards[shard][:2], map(itemgetter(1), rows)
            )
            while captures := list(islice(matches, LINES_PER_BLOCK)):
                yield pa.record_batch({"capture": captures})

    prefixes = urls.select(
        F.explode(_line_prefixes("url", scope)).alias("prefix")
    ).distinct()
    routed = prefixes.select(F.explode(find_shards("prefix")).alias("shard"), "prefix")
    matches = (
        routed.repartition("shard")
        .sortWithinPartitions("shard", "prefix")
        .mapInArrow(search_partition, "capture string")
    )
    return matches.select(F.inline(F.array(F.from_json("capture", schema))))
