"""Dropping boilerplate: lines and passages that many documents share.

Texts are cut into lines and sentences.  As in log parsing, each piece is
placed in a tree of fixed depth: by its number of words, then by its leading
words, then by the rest, with variable fields (numbers, dates, codes, addresses)
generalised on every level.  What ends up in one leaf is one line, so that
"Page 3 of this report" and "Page 7 of this report" are the same.  Pieces
made mostly of fields, such as the rows of a table, are compared as they are:
what differs between them is their content.

The leaves of one branch, alike in their number of words and leading words, form
a template if they differ in one place only, whatever stands there: "This page
was written by Ann for all readers" in one document, "by Tom" in another.  At
least two thirds of the words are the same, in lines of :data:`BRANCHED` words or more;
shorter ones, and those that differ in several places, are different sentences.

A template recurs if it stands in at least :data:`MIN_DOCS` documents that
aren't copies of one another.  Documents with most word pairs in common are
copies, directly or through others, and a group of copies counts once, however
large: its lines are its own text, and whole copies are for document
deduplication to remove.

Neighbouring pieces that recur form a passage.  It is dropped if it has at
least :data:`MIN_WORDS` words; shorter ones ("Yes, of course.") also recur
between documents that have nothing in common.  In scripts without blanks, two
characters count as a word.  Of passages with :data:`LONG`
words or more, two documents that aren't copies are enough.  Such a passage
stays where it is most of the text: that document is a copy of a part of the
other one, and would be lost.

Only built-in functions run.  Texts are read once for short rows of hashes, from
which all is counted, and are shuffled once, to meet the short lists of what to
drop from them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.graph import connected_components
from tapline.llm.joins import sized

MIN_DOCS = 10
MIN_WORDS = 6
#: Words from which a passage recurs if any two unrelated documents have it.
LONG = 50
#: Words of a passage's longest piece; "No. No. No." isn't a passage.
MIN_PIECE = 4
#: Smallest hashes of a document's word pairs, by which copies are compared.
SKETCH = 32
#: The first of them; documents that share two of these are compared.
KEYS = 8
#: Templates (8 bytes each) that are sent to every task; more are joined by a shuffle.
SENT = 1_000_000

#: Pieces end with one of these; their last characters stay with them.  The usual
#: ones come first, those outside ASCII last.
ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
CUT = "\x01"
#: The same cuts, for the rare text that holds the character set at the cuts.
SLOW_CUTS = r"(?<=[\n。！？])|(?<=[.!?]\x20)"
#: Words from which a line shares its branch of the tree with others.
BRANCHED = 10
#: Leading words that tell branches apart.
LEADING = 3
#: Bits of a leaf's number that tell it from others of its branch.
LEAF_BITS = 24
#: Parts of the words behind the leading ones, and bits of each part's hash.
#: Two neighbouring parts may vary, so that a name that lies in both is found.
PARTS, PART_BITS = 6, 10
#: A word with a digit, an at sign or a slash is a variable field.
FIELD_SIGN = r"[0-9@/]"
#: Stands for a field.
ANY = "\x02"
#: Words beside the fields that a piece with generalised fields has at least.
MIN_FIXED = 3
FIELD = r"(?<!\S)[^\s0-9@/]*[0-9@/]\S*"


def _marked(text: Column, ends: Iterable[str]) -> Column:
    for end in ends:
        text = F.replace(text, F.lit(end), F.lit(end + CUT))
    return text


def pieces_of(text: Column) -> Column:
    """The text's lines and sentences; joined they give the text again."""
    # Every end is a search through the text; most texts can't hold the last ones.
    has_any = lambda ends: reduce(or_, [F.contains(text, F.lit(end)) for end in ends])
    ascii_only = F.octet_length(text) == F.length(text)
    usual = ascii_only & ~has_any(ENDS[2:4])
    marked = F.when(usual, _marked(text, ENDS[:2])).when(ascii_only, _marked(text, ENDS[:4])).otherwise(_marked(text, ENDS))
    return F.when(F.contains(text, F.lit(CUT)), F.split(text, SLOW_CUTS)).otherwise(F.split(marked, CUT))


def _lines(text: Column) -> Column:
    """The text's pieces with their fields generalised where enough fixed words
    are left; blank pieces become empty."""
    trimmed = lambda piece: F.btrim(piece, F.lit(" \t\r\n"))
    spaced = lambda piece: F.replace(trimmed(piece), F.lit("\t"), F.lit(" "))
    pieces = pieces_of(text)
    plain = F.when(F.contains(text, F.lit("\t")), F.transform(pieces, spaced)).otherwise(F.transform(pieces, trimmed))
    return F.when(text.rlike(FIELD_SIGN), F.transform(plain, _general)).otherwise(plain)


def _general(line: Column) -> Column:
    """The line with its fields generalised, if it has any and enough fixed words."""
    # The array of one names the generalised line, which would else be made for every use.
    both = F.array(F.struct(line.alias("line"), F.regexp_replace(line, FIELD, ANY).alias("general")))
    return F.when(line.rlike(FIELD_SIGN), F.get(F.transform(both, _chosen), F.lit(0))).otherwise(line)


def _chosen(both: Column) -> Column:
    line, general = both["line"], both["general"]
    fields = F.length(general) - F.length(F.replace(general, F.lit(ANY), F.lit("")))
    fixed = _words(general, _spaced(general)) - fields
    return F.when((fixed >= MIN_FIXED) & (fixed > fields), general).otherwise(line)


def _unspaced(text: Column, words: Column) -> Column:
    """Whether a text has few blanks and is in a script that does without them:
    its characters take three bytes."""
    return (F.octet_length(text) > F.length(text) * 2) & (F.length(text) > words * 8)


def _spaced(line: Column) -> Column:
    """Number of blanks and one."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _words(line: Column, words: Column) -> Column:
    """Number of words of a line with ``words`` between blanks; 0 for an empty one."""
    return F.when(line == "", 0).when(_unspaced(line, words), F.floor(F.length(line) / 2).cast("int")).otherwise(words)


def _pairs(parts: Column, apart: int = 1) -> Column:
    """Hashes of every part with the one that follows ``apart`` places later."""
    return F.zip_with(parts, F.slice(parts, 1 + apart, F.size(parts)), lambda a, b: F.xxhash64(a, b))


def _counted(line: Column, place: Column) -> Column:
    return F.struct(line.alias("line"), place.alias("place"), _spaced(line).alias("words"))


def _with_ends(counted: Column) -> Column:
    """The counted line with the numbers of words at which its parts end; null
    for a short line."""
    words = counted["words"]
    inner = [LEADING + F.floor((words - LEADING) * i / PARTS).cast("int") for i in range(1, PARTS)]
    ends = F.struct(*[end.alias(f"end{i}") for i, end in enumerate([F.lit(LEADING), *inner, words])])
    return F.struct(*[counted[name].alias(name) for name in ("line", "place", "words")], F.when(words >= BRANCHED, ends).alias("ends"))


def _leaf(counted: Column) -> Column:
    """A line's path through the tree as one number, from the ``line`` and its
    ``words``: the upper bits are its branch, the lower ones the whole line.  A
    short line has a branch of its own."""
    line, words = counted["line"], counted["words"]
    branch = F.shiftright(F.xxhash64(words, F.substring_index(line, " ", LEADING)), LEAF_BITS)
    leaf = F.shiftleft(branch, LEAF_BITS).bitwiseOR(F.xxhash64(line).bitwiseAND(F.lit((1 << LEAF_BITS) - 1)))
    return F.when(words < BRANCHED, F.xxhash64(line)).otherwise(leaf)


def _parts(counted: Column) -> Column:
    """Short hashes of the parts of a line behind its leading words, side by
    side in one number; 0 for a short line."""
    line, words = counted["line"], counted["words"]
    ends = [counted["ends"][f"end{i}"] for i in range(PARTS + 1)]
    first_words = lambda text, count: F.call_function("substring_index", text, F.lit(" "), count)
    parts = F.lit(0).cast("long")
    for i, (start, end) in enumerate(itertools.pairwise(ends)):
        # Counted from the nearer end of the line; below 0 these are the last words.
        if i < PARTS // 2:
            part = first_words(first_words(line, end), start - end)
        elif i < PARTS - 1:
            part = first_words(first_words(line, start - words), end - start)
        else:
            part = first_words(line, start - words)
        parts = parts.bitwiseOR(F.shiftleft(F.xxhash64(part).bitwiseAND(F.lit((1 << PART_BITS) - 1)), i * PART_BITS))
    return F.when(words < BRANCHED, F.lit(0).cast("long")).otherwise(parts)


def _spot(counted: Column) -> Column:
    """A line's place in its text and its number of words in one long."""
    return F.shiftleft(counted["place"].cast("long"), 32).bitwiseOR(_words(counted["line"], counted["words"]).cast("long"))


def _branch() -> Column:
    return F.shiftright("leaf", LEAF_BITS).alias("branch")


def recurring_leaves(kinds: DataFrame) -> DataFrame:
    """``leaf``: those that enough kinds of documents have, by themselves or
    with others of their branch that differ in one place.  ``kinds`` has every
    ``leaf, parts, kind`` once."""
    counted = kinds.groupBy("leaf").count().checkpoint()
    often = counted.filter(F.col("count") >= MIN_DOCS).select("leaf")
    branches = counted.groupBy(_branch()).agg(F.count("*").alias("leaves"), F.sum("count").alias("kinds"))
    varied = sized(branches.filter((F.col("leaves") > 1) & (F.col("kinds") >= MIN_DOCS)).select("branch"), most=SENT)
    gaps = [((1 << 2 * PART_BITS) - 1) << i * PART_BITS for i in range(PARTS - 1)]
    templates = F.explode(F.array(*[F.xxhash64("branch", F.lit(gap), F.col("parts").bitwiseAND(F.lit(~gap))) for gap in gaps]))
    within = kinds.withColumn("branch", _branch()).join(varied, "branch", "left_semi").select("leaf", "kind", templates.alias("template"))
    shared = within.select("template", "kind").distinct().groupBy("template").count().filter(F.col("count") >= MIN_DOCS)
    found = within.select("leaf", "template").distinct().join(sized(shared.select("template"), most=SENT), "template", "left_semi")
    return often.unionByName(found.select("leaf")).distinct()


def scanned(docs: DataFrame) -> DataFrame:
    """``key_id, key_text, sketch, leaves, parts, spots, text_words`` for every
    text: the smallest hashes of its word pairs, the leaves of its pieces that
    aren't blank and the hashes of their parts, and for each of these its place and
    number of words in one long."""
    texts = docs.select(F.col("doc_id").alias("key_id"), "text").filter("text is not null")
    key = ["key_id", F.xxhash64("text").alias("key_text")]
    text = F.col("text")
    unspaced = _unspaced(text, F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
    words = F.when(unspaced, F.split(text, "")).otherwise(F.split(text, " "))
    # One pass over the lines: each is searched for blanks once.
    lines = F.filter(F.transform(_lines(text), _counted), lambda line: line["line"] != "")
    tree = F.transform(F.transform(lines, _with_ends), lambda line: F.struct(_leaf(line).alias("leaf"), _parts(line).alias("part"), _spot(line).alias("spot")))
    split = texts.select(*key, unspaced.alias("unspaced"), words.alias("words"), tree.alias("tree"))
    # Without blanks, four characters in a row stand for a pair of words.
    pairs = F.when(F.col("unspaced"), _pairs(_pairs(F.col("words")), 2)).otherwise(_pairs(F.col("words")))
    sketch = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)
    tree = [F.col("tree.leaf").alias("leaves"), F.col("tree.part").alias("parts"), F.col("tree.spot").alias("spots")]
    rows = split.select("key_id", "key_text", sketch.alias("sketch"), *tree)
    total = F.aggregate("spots", F.lit(0).cast("long"), lambda words, spot: words + spot.bitwiseAND(F.lit(0xFFFFFFFF)))
    return rows.withColumn("text_words", total)


def copy_groups(sketches: DataFrame) -> DataFrame:
    """``node, root``: for the hashes of sketches that have copies, the one
    that stands for their group.

    Under every pair of small hashes all documents are compared with one of
    them, so that a large group makes no more comparisons than it has members.
    """
    nodes = sketches.select(F.xxhash64("sketch").alias("node"), "sketch").distinct().checkpoint()
    pairs = [(i, j) for j in range(KEYS) for i in range(j)]
    keys = F.array(*[F.when(F.size("sketch") > j, F.xxhash64(F.get("sketch", F.lit(i)), F.get("sketch", F.lit(j)))) for i, j in pairs])
    keyed = nodes.select("node", F.explode(keys).alias("key")).filter("key is not null")
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last")
    met = keyed.join(sized(shared.select("key", "first"), most=SENT), "key").filter("node != first").select("node", "first").distinct().checkpoint()
    firsts = met.select("first").distinct().join(nodes.select(F.col("node").alias("first"), F.col("sketch").alias("first_sketch")), "first")
    both = met.join(nodes, "node").join(sized(firsts), "first")
    common = F.size(F.array_intersect("sketch", "first_sketch"))
    copies = both.filter(common * 2 > F.greatest(F.size("sketch"), F.size("first_sketch")))
    return connected_components(copies.select(F.col("node").alias("a"), F.col("first").alias("b")))


def long_passages(placed: DataFrame, recurring: DataFrame) -> DataFrame:
    """The rows of ``placed`` in passages of :data:`LONG` words or more that
    stand in documents of two kinds.  Where every piece is ``recurring``, the
    passage goes without being compared.

    From every piece on, and up to every piece, the shortest passage that is
    long enough is compared as a whole; together these cover any longer one.
    """
    key = ["key_id", "key_text"]
    run = F.col("ordinal") - F.row_number().over(Window.partitionBy(*key).orderBy("ordinal"))
    rows = placed.join(recurring.withColumn("often", F.lit(1)), "leaf", "left").withColumn("run", run)
    within = Window.partitionBy(*key, "run")
    rows = rows.withColumns({"run_words": F.sum("words").over(within), "run_often": F.count("often").over(within)})
    rows = rows.withColumns({"pieces": F.count("*").over(within), "longest": F.max("words").over(within)})
    rows = rows.filter((F.col("run_words") >= LONG) & ((F.col("run_often") < F.col("pieces")) | (F.col("longest") < MIN_PIECE)))
    end = F.sum("words").over(within.orderBy("ordinal"))
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("words"))
    # Sums of half hashes can't overflow.
    halves = [F.shiftright("leaf", 32), F.col("leaf").bitwiseAND(F.lit(0xFFFFFFFF))]
    onward, back = within.orderBy("start"), within.orderBy("end")
    for name, window in [("ahead", onward.rangeBetween(0, LONG - 1)), ("behind", back.rangeBetween(1 - LONG, 0))]:
        whole = F.xxhash64(*[F.sum(part).over(window) for part in [F.col("words"), *halves]])
        rows = rows.withColumn(name, F.when(F.sum("words").over(window) >= LONG, whole))
    rows = rows.select(*key, "kind", "text_words", "run", "place", "words", "start", "end", "ahead", "behind").checkpoint()

    passages = rows.select("kind", F.explode(F.array("ahead", "behind")).alias("passage")).filter("passage is not null")
    kinds = passages.groupBy("passage").agg(F.min("kind").alias("first"), F.max("kind").alias("last"))
    shared = sized(kinds.filter("first != last").select("passage"), most=SENT)
    for name in ("ahead", "behind"):
        found = shared.select(F.col("passage").alias(name), F.lit(1).alias(f"{name}_shared"))
        rows = rows.join(found, name, "left")
    begun = F.max("ahead_shared").over(onward.rangeBetween(1 - LONG, 0))
    ended = F.max("behind_shared").over(back.rangeBetween(0, LONG - 1))
    covered = rows.withColumn("covered", F.coalesce(begun, ended)).filter("covered = 1")
    covered = covered.withColumn("covered_words", F.sum("words").over(Window.partitionBy(*key)))
    return covered.filter(F.col("covered_words") * 2 <= F.col("text_words")).select(*key, "place", "words")


def recurring_pieces(docs: DataFrame) -> DataFrame:
    """``key_id, key_text, places, dropped_words``: for documents with
    recurring passages the numbers of the pieces to drop.

    A document is known by its ``doc_id`` and its text's hash.
    """
    texts = scanned(docs).checkpoint()
    groups = sized(copy_groups(texts), most=SENT)
    texts = texts.withColumn("node", F.xxhash64("sketch")).join(groups, "node", "left").withColumn("kind", F.coalesce("root", "node"))
    # Blank pieces have no number, so that a passage goes on behind them.
    pieces = texts.select("key_id", "key_text", "kind", "text_words", "spots", "parts", F.posexplode("leaves").alias("ordinal", "leaf"))
    pieces = pieces.withColumns({name: F.get(f"{name}s", F.col("ordinal")) for name in ("spot", "part")}).drop("spots", "parts")
    pieces = pieces.withColumnRenamed("part", "parts")

    counted = pieces.groupBy(_branch()).agg(F.min("kind").alias("first"), F.max("kind").alias("last"))
    often = sized(counted.filter("first != last").select("branch"), most=SENT)
    # Repeated rows of a document count once.
    placed = pieces.withColumn("branch", _branch()).join(often, "branch", "left_semi").drop("branch").distinct().checkpoint()
    recurring = sized(recurring_leaves(placed.select("leaf", "parts", "kind").distinct().checkpoint()), most=SENT)
    spot = F.col("spot")
    placed = placed.withColumns({"place": F.shiftright(spot, 32).cast("int"), "words": spot.bitwiseAND(F.lit(0xFFFFFFFF))}).drop("spot", "parts")

    found = placed.join(recurring, "leaf", "left_semi")
    key = ["key_id", "key_text"]
    run = F.col("ordinal") - F.row_number().over(Window.partitionBy(*key).orderBy("ordinal"))
    found = found.withColumn("run", run)
    passage = Window.partitionBy(*key, "run")
    found = found.withColumns({"run_words": F.sum("words").over(passage), "longest": F.max("words").over(passage)})
    dropped = found.filter((F.col("run_words") >= MIN_WORDS) & (F.col("longest") >= MIN_PIECE)).select(*key, "place", "words")
    dropped = dropped.unionByName(long_passages(placed, recurring)).distinct()
    return dropped.groupBy(*key).agg(F.collect_set("place").alias("places"), F.sum("words").alias("dropped_words"))


def drop_recurring(docs: DataFrame, report: str | None = None) -> DataFrame:
    """The documents with their columns, and texts without recurring passages.

    ``report`` names a column for the number of words dropped.  No row goes:
    a text of nothing but boilerplate becomes empty.  Null texts stay null,
    repeated rows stay repeated and count as one document, null ids are ids
    like any other.
    """
    places = recurring_pieces(docs)
    same = docs["doc_id"].eqNullSafe(places["key_id"]) & (F.xxhash64(docs["text"]) == places["key_text"])
    joined = docs.join(places, same, "left")
    kept = F.filter(pieces_of(docs["text"]), lambda piece, place: ~F.array_contains(places["places"], place))
    text = F.when(places["places"].isNull(), docs["text"]).otherwise(F.array_join(kept, ""))
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    if report:
        columns.append(F.coalesce(places["dropped_words"], F.lit(0)).cast("long").alias(report))
    return joined.select(*columns)
