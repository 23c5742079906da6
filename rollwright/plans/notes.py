"""Legacy notes: remarks on field cards as property notes, and written notes as events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwright.config import DEFAULT, RunConfig
from rollwright.functions import blank_null, not_blank, packed_date
from rollwright.operators import first_per_group, stitch, unpivot_groups
from rollwright.plans.base import typed
from rollwright.sources.legacy import of_kind, read_legacy, scan_years

REMARKS = ("NoteRemark", "NOTRM2")
NOTE_SCHEMA = [("property_key", "bigint"), ("notes_key", "bigint"), ("remark_column", "string"), ("content", "string")]


def noted_properties(py: DataFrame) -> DataFrame:
    """Each property and the key of its notes, once; key 0 means that it has none."""
    return py.filter(F.col("NotesKey") != 0).select("PropertyKey", "NotesKey").distinct()


def property_notes(py: DataFrame, notes: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The two remarks on the current year's field cards as notes, each exactly as stored; blank remarks give none."""
    cards = of_kind(notes, "note").select("NotesKey", *REMARKS).dropDuplicates(["NotesKey"])
    rows = noted_properties(py.filter(F.col("year") == cfg.current_year)).join(cards, "NotesKey")
    remarks = [{"remark_column": F.lit(c), "content": F.col(c), "keep": not_blank(c)} for c in REMARKS]
    ids = [F.col("PropertyKey").alias("property_key"), F.col("NotesKey").alias("notes_key")]
    return typed(unpivot_groups(rows, ids, remarks), NOTE_SCHEMA)


def run_property_notes(spark: SparkSession, root: str) -> DataFrame:
    year = DEFAULT.current_year
    return property_notes(scan_years(spark, root, "property_year", year, year), read_legacy(spark, root, "note_record"))


# Notes with this source are about the property; others are about its owner or its protests.
PROPERTY_SOURCE = "PRPC"
EVENT_TEXT_CHARS = 500
EVENT_SCHEMA = [("property_key", "bigint"), ("notes_key", "bigint"), ("note_seq", "int"), ("text", "string"), ("event_date", "date"),
                ("created_by", "string"), ("remarks", "string")]


def note_bodies(details: DataFrame) -> DataFrame:
    """The first 500 characters of each note's pieces, joined in their order.

    Only the pieces that reach into those characters are gathered, so a note
    of very many pieces stays small.
    """
    before = Window.partitionBy("NotesKey", "NoteSeq").orderBy("NDTSEQ").rowsBetween(Window.unboundedPreceding, -1)
    pieces = details.dropDuplicates(["NotesKey", "NoteSeq", "NDTSEQ"]).filter(F.length("NoteText") > 0)
    begins = F.coalesce(F.sum(F.length("NoteText")).over(before), F.lit(0))
    return (pieces.withColumn("begins", begins).filter(F.col("begins") < EVENT_TEXT_CHARS)
            .groupBy("NotesKey", "NoteSeq").agg(F.substring(stitch(F.col("NoteText"), F.col("NDTSEQ")), 1, EVENT_TEXT_CHARS).alias("body")))


def note_events(py: DataFrame, notes: DataFrame) -> DataFrame:
    """One event per property and written note about it: subject and body, cut to 500 characters.

    Dated by the day the note was made, with the remarks of its field card. A
    note without a subject or a body keeps what it has; one with neither has no text.
    """
    cards = of_kind(notes, "note").filter(F.trim("NoteSource") == PROPERTY_SOURCE).dropDuplicates(["NotesKey"]).select(
        "NotesKey", F.concat_ws(" ", *[blank_null(c) for c in REMARKS]).alias("remarks"))
    headers = first_per_group(of_kind(notes, "note_header"), ["NotesKey", "NoteSeq"], ["CreatedOn", "Subject", "CreatedBy"])
    events = (noted_properties(py).join(cards, "NotesKey")
              .join(headers.select("NotesKey", "NoteSeq", "Subject", "CreatedBy", "CreatedOn"), "NotesKey")
              .join(note_bodies(of_kind(notes, "note_detail")), ["NotesKey", "NoteSeq"], "left"))
    text = F.substring(F.concat_ws(" - ", blank_null("Subject"), "body"), 1, EVENT_TEXT_CHARS)
    out = events.select(
        F.col("PropertyKey").alias("property_key"), F.col("NotesKey").alias("notes_key"), F.col("NoteSeq").alias("note_seq"),
        blank_null(text).alias("text"), packed_date("CreatedOn").alias("event_date"), blank_null("CreatedBy").alias("created_by"),
        blank_null("remarks").alias("remarks"))
    return typed(out, EVENT_SCHEMA)


def run_note_events(spark: SparkSession, root: str) -> DataFrame:
    return note_events(scan_years(spark, root, "property_year", DEFAULT.first_year, DEFAULT.last_year),
                       read_legacy(spark, root, "note_record"))
