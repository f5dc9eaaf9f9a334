"""Conversations rebuilt from the quotations in messages.

Replies quote what they answer, with a ``>`` for each level.  Runs of lines of one
level are passages; their normalised text is hashed and joined to the latest earlier
message that says the same in its own words, if possible in answer to what the next
level quotes.  Following these links to their start
gives conversations, whose messages are handed on without quotations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.session import cut_lineage, work_dir

QUOTE, ATTRIBUTION = r"^(?:[ \t]*>)+", r"(?i)^\s*(?:on\b.*\bwrote|.*\bschrieb\b.*|le\b.*\ba écrit)\s*:\s*$"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def passages(text: Column) -> Column:
    """Runs of lines of one quote level: ``level`` (0: own words) and ``lines`` without their marks."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, QUOTE, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(x, QUOTE + " ?", "").alias("line")))

    def starts(found: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (
            F.get(found, i)["level"] != F.get(found, i - 1)["level"]))

    def runs(found: Column) -> Column:
        return bound(starts(found), lambda first: F.transform(first, lambda a, k: F.struct(
            F.get(found, a)["level"].alias("level"),
            F.transform(F.slice(found, a + 1, F.coalesce(F.get(first, k + 1), F.size(found)) - a),
                        lambda x: x["line"]).alias("lines"))))

    return bound(lines, runs)


def normalised(text: Column) -> Column:
    """``text`` in lower case, its words with single blanks between; null without words."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", plain)


def _with_contexts(found: Column) -> Column:
    """Passages with words besides attributions, each with ``whole``, its normalised text, and what it answers: passages of the next level beside it."""
    def without_attribution(p: Column) -> Column:
        return bound(F.filter(p["lines"], lambda x: ~F.rlike(x, F.lit(ATTRIBUTION))), lambda lines: F.struct(
            p["level"].alias("level"), lines.alias("lines"), normalised(F.array_join(lines, " ")).alias("whole")))

    plain = F.filter(F.transform(found, without_attribution), lambda p: p["whole"].isNotNull())
    return bound(plain, lambda known: F.transform(known, lambda p, i: F.struct(
        p["level"].alias("level"), p["lines"].alias("lines"), p["whole"].alias("whole"),
        F.filter(F.array(F.get(known, i - 1), F.get(known, i + 1)), lambda o: o["level"] == p["level"] + 1).alias("answered"))))


def _statements(parts: DataFrame, own: bool, least_words: int) -> DataFrame:
    """What messages say themselves, or quote: the hash and size of each passage and of each of its lines.

    Each comes alone and, with ``context`` 1, once more for each passage that it answers.
    A whole passage also comes with each line of these, since quotations get trimmed.
    Of what is quoted, lines under ``least_words`` words count only as a whole passage.
    """
    rows = parts.select("message", "sent", F.explode(_with_contexts(F.col("passages"))).alias("p")) \
        .where("p.level = 0" if own else "p.level > 0")
    said = F.array_distinct(F.concat(F.array("p.whole"), F.transform("p.lines", normalised)))
    rows = rows.select("message", "sent", "p.level", "p.whole", "p.answered", F.explode(said).alias("said")) \
        .where("said is not null").withColumn("long", F.size(F.split("said", " ")) >= least_words)
    if not own:
        rows = rows.where("long or said = whole")
    lines = F.flatten(F.transform("answered", lambda o: F.transform(o["lines"], normalised)))
    answered = F.concat(F.transform("answered", lambda o: o["whole"]),
                        F.when(F.col("said") == F.col("whole"), lines).otherwise(F.array().cast("array<string>")))
    contexts = F.concat(F.array(F.lit("")), F.array_distinct(F.filter(answered, lambda x: x.isNotNull())))
    return rows.select("message", "sent", "level", "said", "long", F.explode(contexts).alias("answers")).select(
        "message", "sent", "level", F.md5(F.concat_ws("\n", "said", "answers")).alias("hash"), F.length("said").alias("size"),
        (F.col("answers") != "").cast("int").alias("context"), (F.col("long") | (F.col("answers") != "")).alias("sure"))


def _latest_before(quoted: DataFrame, said: DataFrame, slot: int) -> DataFrame:
    """``quoted`` with ``parent``: the last message before it that says the same.

    Times are cut into slots of ``slot`` seconds, so that a phrase that everybody
    uses is not one task.  Earlier slots count with their last message only.
    """
    said = said.groupBy("hash", "sent").agg(F.max("message").alias("original"))
    none = said.schema["original"].dataType
    rows = quoted.withColumn("original", F.lit(None).cast(none)).unionByName(said, allowMissingColumns=True) \
        .withColumn("slot", F.floor(F.col("sent") / slot))
    last = said.groupBy("hash", F.floor(F.col("sent") / slot).alias("slot")).agg(F.max_by("original", "sent").alias("last"))
    slots = rows.select("hash", "slot").distinct().join(last, ["hash", "slot"], "left")
    before = slots.withColumn("before", F.last("last", True).over(
        Window.partitionBy("hash").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    within = F.last("original", True).over(Window.partitionBy("hash", "slot").orderBy("sent").rangeBetween(
        Window.unboundedPreceding, -1))
    return rows.withColumn("within", within).where("message is not null").join(before, ["hash", "slot"]) \
        .withColumn("parent", F.coalesce("within", "before")).where("parent is not null")


def conversations(messages: DataFrame, message: str = "message_id", sent: str = "sent_at", text: str = "text",
                  least_words: int = 3, slot: int = 3600) -> DataFrame:
    """``messages`` with ``own_text``, ``parent_id``, ``conversation_id`` and ``depth``, for a chat sort by these and the time.

    ``message`` must be a unique long; ``sent`` is a time or a whole number of seconds.
    ``own_text`` leaves out quotations and the lines that announce them.  The parent
    is the latest earlier message that says what is quoted, by least quote level, then
    one that answers what the next quote level says, then by longest passage.  Passages under
    ``least_words`` words come last unless the next quote level fits.  A message
    whose quotations aren't found starts a conversation (``depth`` 0), and so does one
    with a null text or time.  Equal messages at one time count as the one with the
    largest id.  Rows that share an id are one message, sent at the earliest of their
    times.  Rows with a null id stay alone.  An empty table gives no rows.  Other
    columns stay as they are; those named like the results are replaced.
    """
    added = ["own_text", "parent_id", "conversation_id", "depth"]
    messages = messages.drop(*added)
    parts = messages.select(F.struct(*messages.columns).alias("row"), F.col(message).alias("message"),
                            F.col(sent).cast("long").alias("sent"), passages(F.col(text)).alias("passages"))
    own = F.flatten(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["lines"]))
    clean = F.trim(F.array_join(F.filter(own, lambda x: ~F.rlike(x, F.lit(ATTRIBUTION))), "\n"))
    clean = F.regexp_replace(clean, r"^\s+|\s+$", "")
    # Written once, since what is said and what is quoted both start from it.
    path = work_dir(messages.sparkSession, "passages")
    parts.where("message is not null and sent is not null").select(
        "message", F.min("sent").over(Window.partitionBy("message")).alias("sent"), "passages").write.parquet(path)
    keyed = messages.sparkSession.read.parquet(path)
    found = _latest_before(_statements(keyed, False, least_words), _statements(keyed, True, least_words), slot)
    links = cut_lineage(found.groupBy("message").agg(F.max_by(
        "parent", F.struct("sure", -F.col("level"), "context", "size", "parent")).alias("parent")))
    # Each round doubles the distance that a message looks back; those that have reached a start are not joined again.
    roots = links.select("message", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    while roots.where("open").limit(1).count():
        further = roots.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                               F.col("open").alias("still"))
        moved = roots.where("open").join(further, "root", "left").select(
            "message", "parent", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("still", F.lit(False)).alias("open"))
        roots = cut_lineage(roots.where("not open").unionByName(moved))
    placed = parts.select("row", "message", clean.alias("own_text")).join(
        roots.select("message", "parent", "root", "depth"), "message", "left")
    return placed.select("row.*", "own_text", F.col("parent").alias("parent_id"), F.coalesce("root", "message").alias("conversation_id"),
                         F.coalesce("depth", F.lit(0)).alias("depth"))
