"""A two-level index that maps URLs to the locations of their captures in web archives.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains form one key range.
Each task writes its sorted range to a file of independently compressed blocks of lines, plus a sparse block index
with one entry per block. A lookup uses binary search to find the files and then the blocks, and fetches only those
blocks with range reads. Only the file manifest is collected; block indexes and blocks stay on the executors.

Edge cases: a null URL maps to the empty key, and text that is not a URL is used as a key as is. A lookup returns
all captures of a key, even if they span multiple blocks and files.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substring_index,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.llm.batches import rows_to_batches, iter_rows, text_or_empty
from rainfare.sources.storage import Location, TaskFolder
from rainfare.tasks import RecordBatches, map_batches

BLOCK_LINES = 3000

CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_MANIFEST_SCHEMA = pa.schema(
    {"first_key": pa.string(), "last_key": pa.string(), "file": pa.string()}
)
_PROBE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "low": pa.string(),
        "high": pa.string(),
    }
)
# Matches scheme, user info, host, port, path and query. The fragment is ignored.
_URL = r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
# Keys contain no control characters, so appending one gives a tight exclusive upper bound for a key.
_AFTER_KEY, _AFTER_PREFIX = "\x01", "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: `https://www.Example.org/a/?b=1&a=2#top` becomes `org,example)/a?a=2&b=1`.

    Case, scheme, user, a leading `www`, a default port, a trailing slash, the order of the arguments and the
    fragment make no difference.
    """
    normalized = regexp_replace(
        lower(trim(text_or_empty(url))), r"[\x00-\x20\x7F]", "%20"
    )
    scheme, host, port, path, query = (
        regexp_extract(normalized, _URL, group) for group in range(1, 6)
    )
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    is_default_port = (port == "") | concat(scheme, lit(":"), port).isin(
        "http:80", "https:443"
    )
    key = concat(
        array_join(reverse(labels), ","),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )
    return when(normalized == "", "").otherwise(key)


class CaptureIndex:
    """A folder of CDXJ files, their block indexes, and a file manifest that is written last."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location

    def exists(self) -> bool:
        return (self.location / "files" / "_SUCCESS").exists()

    def write(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index `CAPTURE_SCHEMA` rows. Also sorting by file and offset spreads a hot key across tasks."""
        sorted_df = captures.select(CAPTURE_SCHEMA.names).orderBy(
            "key", "file", "offset"
        )
        writer = partial(_write_file, self.location.for_tasks(), block_lines)
        map_batches(sorted_df, writer, from_arrow_schema(_MANIFEST_SCHEMA)).write.mode(
            "append"
        ).parquet(self._files_uri)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Look up the captures of every value in the `url` column, returning each capture once."""
        keys = urls.select(url_key("url").alias("low")).distinct()
        return self.find_ranges(keys.withColumn("high", concat("low", lit(_AFTER_KEY))))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Look up the captures of every `domain` and its subdomains on any port, returning each capture once."""
        host = substring_index(url_key("domain"), ")", 1)
        prefixes = domains.select(
            explode(array(*(concat(host, lit(sep)) for sep in "),:"))).alias("low")
        )
        return self.find_ranges(
            prefixes.distinct().withColumn("high", concat("low", lit(_AFTER_PREFIX)))
        )

    def find_ranges(self, ranges: DataFrame) -> DataFrame:
        """Return one `CAPTURE_SCHEMA` row per capture whose key falls in any half-open range [`low`, `high`)."""
        folder = self.location.for_tasks()
        manifest_df = self.spark.read.schema(
            from_arrow_schema(_MANIFEST_SCHEMA)
        ).parquet(self._files_uri)
        files = sorted(map(tuple, manifest_df.collect()))
        sorted_ranges = ranges.select("low", "high").orderBy("low")
        probes = map_batches(
            sorted_ranges,
            partial(_find_blocks, folder, files),
            from_arrow_schema(_PROBE_SCHEMA),
        )
        probes_by_block = probes.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_batches(
            probes_by_block,
            partial(_search_blocks, folder),
            from_arrow_schema(CAPTURE_SCHEMA),
        )

    @property
    def _files_uri(self) -> str:
        return (self.location / "files").uri


def _write_file(
    folder: TaskFolder, block_lines: int, batches: RecordBatches
) -> RecordBatches:
    """Write one CDXJ line (key and JSON object) per capture, and a block index of first/last key, offset and size."""
    blocks = batched(iter_rows(batches), block_lines)
    if not (first_block := next(blocks, None)):
        return
    name = f"captures-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
    block_index = []
    with folder.create(f"{name}.cdxj.gz") as output:
        for block in chain([first_block], blocks):
            keys = [capture.pop("key") for capture in block]
            content = gzip.compress(
                "".join(f"{k} {json.dumps(c)}\n" for k, c in zip(keys, block)).encode(),
                6,
                mtime=0,
            )
            block_index.append((keys[0], keys[-1], output.tell(), len(content)))
            output.write(content)
    with folder.create(f"{name}.blocks.json") as output:
        output.write(json.dumps(block_index).encode())
    yield from rows_to_batches(
        [(block_index[0][0], block_index[-1][1], name)], _MANIFEST_SCHEMA
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary search sorted `(first_key, last_key, ...)` entries for those that overlap [`low`, `high`)."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_left(
            entries, high, key=itemgetter(0)
        )
    ]


def _find_blocks(
    folder: TaskFolder, files: list[tuple], batches: RecordBatches
) -> RecordBatches:
    @lru_cache(maxsize=4)
    def load_block_index(name: str) -> list[list]:
        with folder.open(f"{name}.blocks.json") as file:
            return json.loads(file.read())

    probes = (
        (name, offset, length, low, high)
        for low, high in map(itemgetter("low", "high"), iter_rows(batches))
        for _, _, name in _find_overlapping_entries(files, low, high)
        for _, _, offset, length in _find_overlapping_entries(
            load_block_index(name), low, high
        )
    )
    return rows_to_batches(probes, _PROBE_SCHEMA)


def _search_blocks(folder: TaskFolder, batches: RecordBatches) -> RecordBatches:
    for (name, offset, length), probes in groupby(
        iter_rows(batches), itemgetter("file", "offset", "length")
    ):
        with folder.open(f"{name}.cdxj.gz") as file:
            lines = (
                gzip.decompress(file.read_at(length, offset))
                .decode()
                .removesuffix("\n")
                .split("\n")
            )
        keys, locations = zip(*(line.split(" ", 1) for line in lines))
        spans = (
            range(bisect_left(keys, probe["low"]), bisect_left(keys, probe["high"]))
            for probe in probes
        )
        matches = set(chain.from_iterable(spans))
        yield from rows_to_batches(
            ((keys[i], *json.loads(locations[i]).values()) for i in sorted(matches)),
            CAPTURE_SCHEMA,
        )
