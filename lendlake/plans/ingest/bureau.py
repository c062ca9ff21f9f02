"""Ingest credit bureau XML files as one report per person and batch."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, explode, expr

from lendlake.functions.identifiers import matches_format
from lendlake.functions.sql import literal, with_computed
from lendlake.functions.times import parse_timestamp
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.ingest.drop_folders import MAX_BODY_BYTES, BlockParser, load_folder
from lendlake.plans.ingest.loading import Feed, load_feed
from lendlake.sources.file_blocks import stream_files
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.landed_files import DropFolder
from lendlake.sources.store import TableSpec

FILE_SCHEMA = """struct<
    batch_id string,
    report_ts string,
    subjects array<struct<emirates_id string, score string, flags array<string>>>>"""

_XML_PARSE_ERRORS = (ElementTree.ParseError, ValueError, LookupError)

# Delinquency flags registered by the bureau.
DELINQUENCY_FLAGS = ("Dpd30Plus", "Dpd60Plus")

REPORT_COLUMNS = (
    "emirates_id",
    "bureau_batch_id",
    "report_ts",
    "bureau_score",
    "delinquency_flags",
    "raw_object_id",
)


def _extract_subjects(tree: ElementTree.Element) -> list[tuple]:
    def parse_subject(element: ElementTree.Element) -> tuple:
        delinquencies = element.find("Delinquencies")
        flags = (
            {}
            if delinquencies is None
            else {flag.tag: (flag.text or "").strip() for flag in delinquencies}
        )
        return (
            element.findtext("EmiratesId", "").strip() or None,
            element.findtext("BureauScore", "").strip(),
            sorted(f"{tag}={text}" for tag, text in flags.items()),
        )

    return [parse_subject(element) for element in tree.iter("Subject")]


def _parse_header(attributes: Mapping[str, str]) -> tuple:
    return attributes.get("batchId") or None, attributes.get("reportTs") or None


def _parse_xml(bodies: pa.Array) -> pa.Array:
    """Parse XML bodies into ``FILE_SCHEMA`` structs, returning null for malformed files.

    Spark's XML functions cannot find elements at arbitrary depth or tolerate malformed files.
    """

    def parse_file(body: bytes) -> tuple | None:
        try:
            # Bodies are UTF-8 regardless of the declared encoding.
            root = ElementTree.fromstring(body, ElementTree.XMLParser(encoding="utf-8"))
        except _XML_PARSE_ERRORS:
            return None
        return *_parse_header(root.attrib), _extract_subjects(root)

    string_type = pa.string()
    subject_type = pa.struct(
        {
            "emirates_id": string_type,
            "score": string_type,
            "flags": pa.list_(string_type),
        }
    )
    file_type = pa.struct(
        {
            "batch_id": string_type,
            "report_ts": string_type,
            "subjects": pa.list_(subject_type),
        }
    )
    return pa.array([parse_file(body) for body in bodies.to_pylist()], file_type)


class _SubjectCollector:
    """An ``XMLParser`` target that builds only ``Subject`` subtrees, one at a time."""

    def __init__(self) -> None:
        self.heading, self.subjects = None, []
        self._tree = ElementTree.TreeBuilder()
        self._depth = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.heading = self.heading or _parse_header(attributes)
        if self._depth or tag == "Subject":
            self._tree.start(tag, attributes)
            self._depth += 1

    def data(self, text: str) -> None:
        if self._depth:
            self._tree.data(text)

    def end(self, tag: str) -> None:
        if self._depth:
            element, self._depth = self._tree.end(tag), self._depth - 1
            if not self._depth:
                self.subjects += _extract_subjects(element)
                self._tree = ElementTree.TreeBuilder()


def read_xml_blocks(blocks: Iterable[bytes]) -> Iterator[dict]:
    """Parse an XML file incrementally, yielding chunks with their subject offset in ``earlier``.

    If the XML is malformed, the last chunk has a null ``file``.
    """
    collector, offset = _SubjectCollector(), 0
    parser = ElementTree.XMLParser(target=collector, encoding="utf-8")
    try:
        for step in chain(
            (partial(parser.feed, block) for block in blocks), [parser.close]
        ):
            step()
            if subjects := collector.subjects:
                yield {"earlier": offset, "file": (*collector.heading, subjects)}
                collector.subjects, offset = [], offset + len(subjects)
    except _XML_PARSE_ERRORS:
        yield {"earlier": 0, "file": None}
    else:
        if not offset:
            yield {"earlier": 0, "file": (*collector.heading, [])}


def flag_name(flag: str) -> str:
    """Return SQL that extracts the element name from a ``Tag=text`` delinquency flag."""
    return f"regexp_extract({flag}, {literal(r'^(?:\{[^}]*\})?[^=]*')}, 0)"


def flags_as_map(flags: str) -> str:
    """Return SQL that converts an array of ``Tag=text`` flags to the map used in JSON documents."""
    name = flag_name("flag")
    entry = f"struct({name}, substr(flag, length({name}) + 2))"
    return f"map_from_entries(transform({flags}, flag -> {entry}))"


def parse_bureau_files(objects: DataFrame) -> DataFrame:
    """Return one row per file with its batch ID, report timestamp, subjects and any ``error``."""
    parsed = objects.select(
        "object_id",
        "received_at",
        explode(array(arrow_udf(_parse_xml, FILE_SCHEMA)(expr("binary(body)")))),
    )
    return _validate_files(parsed.toDF("object_id", "received_at", "file"))


def _validate_files(parsed: DataFrame) -> DataFrame:
    return with_computed(
        parsed, report_ts=parse_timestamp("file.report_ts")
    ).selectExpr(
        "* EXCEPT (file)",
        "file.batch_id",
        "file.subjects",
        """CASE WHEN file IS NULL THEN 'malformed_xml'
                WHEN report_ts IS NULL AND file.report_ts IS NOT NULL THEN 'unreadable_report_ts'
           END AS error""",
    )


def parse_bureau_records(objects: DataFrame) -> DataFrame:
    """Return one record per subject in each valid file, and one error record per invalid file."""
    return _explode_subjects(
        parse_bureau_files(objects).selectExpr("*", "0 AS earlier")
    )


def _parse_blocks(objects: DataFrame, blocks: DataFrame) -> DataFrame:
    """Parse the blocks of large files into subject records.

    Chunks are materialized first because a file is only known to be well-formed once fully read.
    """
    chunks = materialize(
        stream_files(blocks, read_xml_blocks, f"earlier int, file {FILE_SCHEMA}")
    )
    malformed = chunks.filter("file IS NULL")
    filtered_chunks = chunks.join(
        broadcast(malformed), "object_id", "left_anti"
    ).unionByName(malformed)
    timestamped_chunks = filtered_chunks.join(
        broadcast(objects.select("object_id", "received_at")), "object_id"
    )
    return _explode_subjects(
        _validate_files(timestamped_chunks).filter("error IS NULL OR earlier = 0")
    )


def _explode_subjects(chunks: DataFrame) -> DataFrame:
    subjects = chunks.selectExpr(
        "* EXCEPT (subjects)",
        "posexplode(IF(error IS NULL, subjects, array(NULL))) AS (position, subject)",
    )
    is_integer = matches_format("subject.score", "[+-]?[0-9]+")
    return subjects.selectExpr(
        "object_id",
        "received_at",
        "earlier + position AS position",
        "coalesce(error, IF(subject.emirates_id IS NULL, 'missing_emirates_id', NULL)) AS error",
        "subject.emirates_id",
        "coalesce(batch_id, 'UNKNOWN') AS bureau_batch_id",
        "report_ts",
        f"IF({is_integer}, try_cast(subject.score AS int), NULL) AS bureau_score",
        "subject.flags AS delinquency_flags",
        "object_id AS raw_object_id",
    )


BUREAU = Feed(
    name="aecb",
    sources=("aecb",),
    parse=lambda lake, objects: parse_bureau_records(objects),
    table=TableSpec(
        "silver/bureau_reports",
        key=("emirates_id", "bureau_batch_id"),
        merge=MergeRule(
            latest=Pick(
                by=("received_at", "raw_object_id", "position"),
                values=("report_ts", "bureau_score", "delinquency_flags"),
            )
        ),
    ),
    raw_date_column="ingest_date",
)


def bureau_xml_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed bureau files into the report table, with lineage to each report's source file.

    The most recently received report is kept for each person and batch. Unparseable files and
    subjects without a national ID are logged and do not fail the load.
    """
    return load_feed(Lake(spark, input_dir, output_dir), BUREAU).selectExpr(
        *REPORT_COLUMNS
    )


def bureau_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    incremental: bool = False,
    max_body_bytes: int = MAX_BODY_BYTES,
) -> DataFrame:
    """Load the bureau's ``*.xml`` files from a drop folder into the report table.

    Files larger than ``max_body_bytes`` are parsed one subject at a time in bounded memory. If
    ``incremental``, a checkpoint tracks processed paths and overwritten files are not reloaded.
    """
    folder = DropFolder(
        spark, input_dir, "*.xml", "'aecb'", max_body_bytes=max_body_bytes
    )
    block_parser = BlockParser("</Subject>", _parse_blocks)
    lake = Lake(spark, input_dir, output_dir)
    return load_folder(lake, BUREAU, folder, incremental, block_parser).selectExpr(
        *REPORT_COLUMNS
    )
