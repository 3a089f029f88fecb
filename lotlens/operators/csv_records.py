"""CSV records from text lines: quoted fields, doubled quotes and records spanning lines.

A file is its lines in ``line_no`` order joined by line feeds. Whether a line break ends a
record depends on whether it falls inside a quoted field, which depends on everything before it
in the file. Instead of reading a file in one task, each line is summarised as a function of
its entry state (outside or inside quotes) to its exit state. Such functions compose, so a
prefix scan gives every line's entry state: inside fixed-size blocks of lines, then across the
block summaries of a file (a few numbers for every 65,536 lines).
Only records that span lines are grouped.

Field rules: a field that starts with a double quote runs to the matching closing quote and
may hold commas, line breaks and doubled quotes (one quote each); text after the closing quote
is kept. Other fields run to the next comma, quotes included. A line's trailing CR belongs to
its line break unless the break lies inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


# A line that, read from outside quotes, ends inside an unterminated quoted field.
_QUOTED = r'"(?:[^"]|"")*+'
_FIELD = rf'(?:{_QUOTED}"[^,]*+|[^,"][^,]*+|)'
ENDS_QUOTED = rf"^(?:{_FIELD},)*+{_QUOTED}\z"
# One field per match, with its leading comma (records are matched with a comma in front, so
# every match consumes a character and an empty first field is not skipped).
FIELD_RE = rf',({_QUOTED}"[^,]*+|{_QUOTED}\z|[^,]*+)'
_UNQUOTE = r'(?s)^"((?:[^"]|"")*+)(?:"(.*))?\z'

# Lines per block of the two-level scan of quote states.
BLOCK_LINES = 1 << 16


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _prefix(df: DataFrame, part: list[str], order: str, a: str, b: str, out: str) -> DataFrame:
    """Inclusive prefix composition of per-row state functions.

    Row i maps entry state False to ``a`` and True to ``b``. Adds ``{out}_a`` and ``{out}_b``:
    the exit state after rows 1..i (in ``order`` within ``part``) for entry False and True.
    A constant row (a == b) fixes the state; later rows either keep it (a=False, b=True) or flip
    it (a=True, b=False), so the prefix is the last constant and the parity of later flips.
    """
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum((F.col(a) & ~F.col(b)).cast("int")).over(upto)
    df = df.withColumn("_flips", flips)
    last_const = F.max(F.when(F.col(a) == F.col(b), F.struct(F.col(order).alias("o"), F.col(a).alias("v"),
                                                              F.col("_flips").alias("f")))).over(upto)
    df = df.withColumn("_last", last_const)
    fixed = F.col("_last.v") != _odd(F.col("_flips") - F.col("_last.f"))
    free = _odd(F.col("_flips"))
    return (df.withColumn(f"{out}_a", F.when(F.col("_last").isNotNull(), fixed).otherwise(free))
            .withColumn(f"{out}_b", F.when(F.col("_last").isNotNull(), fixed).otherwise(~free))
            .drop("_flips", "_last"))


def _block_entries(blocks: DataFrame) -> DataFrame:
    """For each block of a file, the quote state it is entered with (``_entry``) and the line of
    the last record start before it (``_carry``).

    A block is summarised by its state function (``_ta``, ``_tb``) and by the last record start
    inside it when entered outside (``_msa``) or inside (``_msb``) quotes.
    """
    b = _prefix(blocks, ["file_id"], "_blk", "_ta", "_tb", "_p")
    by_block = Window.partitionBy("file_id").orderBy("_blk")
    b = b.withColumn("_entry", F.coalesce(F.lag("_p_a").over(by_block), F.lit(False)))
    b = b.withColumn("_ms", F.when(F.col("_entry"), F.col("_msb")).otherwise(F.col("_msa")))
    b = b.withColumn("_carry", F.max("_ms").over(by_block.rowsBetween(Window.unboundedPreceding, -1)))
    return b.select("file_id", "_blk", "_entry", "_carry")


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_id, start_no, record, terminated) from (file_id, line_no, line).

    ``start_no`` is the line number where the record begins; ``terminated`` is false only for a
    record cut off by the end of its file inside quotes.
    """
    # Lines move once, to their block's partition; the regular expressions then run there, in
    # parallel over blocks, and the scans below need no further shuffle.
    blocked = (lines.select("file_id", "line_no", "line",
                            F.floor(F.col("line_no") / F.lit(block_lines)).alias("_blk"))
               .repartition("file_id", "_blk"))
    base = blocked.select(
        "file_id", "line_no", "line", "_blk",
        F.col("line").rlike(ENDS_QUOTED).alias("_a"),
        F.concat(F.lit('"'), F.col("line")).rlike(ENDS_QUOTED).alias("_b"))
    part, prev = ["file_id", "_blk"], Window.partitionBy("file_id", "_blk").orderBy("line_no")
    scanned = _prefix(base, part, "line_no", "_a", "_b", "_in")
    scanned = (scanned
               .withColumn("_xa", F.coalesce(F.lag("_in_a").over(prev), F.lit(False)))
               .withColumn("_xb", F.coalesce(F.lag("_in_b").over(prev), F.lit(True))))
    upto = prev.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (scanned
               .withColumn("_sa", F.max(F.when(~F.col("_xa"), F.col("line_no"))).over(upto))
               .withColumn("_sb", F.max(F.when(~F.col("_xb"), F.col("line_no"))).over(upto)))
    blocks = scanned.groupBy("file_id", "_blk").agg(
        F.max_by(F.struct("_in_a", "_in_b"), "line_no").alias("_t"),
        F.max("_sa").alias("_msa"), F.max("_sb").alias("_msb"))
    blocks = blocks.select("file_id", "_blk", F.col("_t._in_a").alias("_ta"), F.col("_t._in_b").alias("_tb"),
                           "_msa", "_msb")
    # Only these summaries are stored; the lines are read again for the second pass.
    entries = _block_entries(blocks).checkpoint(eager=True)
    tagged = scanned.join(entries, ["file_id", "_blk"])
    state_in = F.when(F.col("_entry"), F.col("_xb")).otherwise(F.col("_xa"))
    own_start = F.when(F.col("_entry"), F.col("_sb")).otherwise(F.col("_sa"))
    tagged = tagged.select("file_id", "line_no", "line", "_a", "_b", state_in.alias("_q"),
                           F.coalesce(F.greatest(own_start, F.col("_carry")), F.col("line_no")).alias("start_no"))
    single = (tagged.where(~F.col("_q") & ~F.col("_a"))
              .select("file_id", "start_no", F.col("line").alias("record"), F.lit(True).alias("terminated")))
    multi = (tagged.where(F.col("_q") | F.col("_a"))
             .withColumn("_exit", F.when(F.col("_q"), F.col("_b")).otherwise(F.col("_a")))
             .groupBy("file_id", "start_no")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls"),
                  (~F.max_by("_exit", "line_no")).alias("terminated"))
             .select("file_id", "start_no", F.array_join(F.transform("_ls", lambda s: s["line"]), "\n")
                     .alias("record"), "terminated"))
    records = single.unionByName(multi)
    text = F.when(F.col("terminated"), F.regexp_replace("record", r"\r\z", "")).otherwise(F.col("record"))
    return records.withColumn("record", text)


def unquote(field: Column) -> Column:
    """The value of one raw CSV field: outer quotes removed, doubled quotes made single."""
    body = F.regexp_extract(field, _UNQUOTE, 1)
    tail = F.regexp_extract(field, _UNQUOTE, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(field)


def record_fields(record: Column) -> Column:
    """The values of a record's fields, in order; empty values are null.

    One array per record: binding fields by position then reads it, so the field regex runs
    once per record (separate expressions per field were inlined into every field and every
    pushed-down filter, and measured about 40 % slower).
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_RE), 1)
    return F.transform(raw, lambda f: F.nullif(unquote(f), F.lit("")))


def typed_records(lines: DataFrame, names: list[str], types: dict, skip_records: tuple[str, ...] = (),
                  block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_id, names...) with fields bound by position; the first line of each file is its
    header, blank records and records equal to one of ``skip_records`` are skipped, missing
    fields are null and surplus ones ignored. ``types`` maps a column to a parser (a
    Column -> Column function)."""
    recs = csv_records(lines, block_lines)
    recs = recs.where((F.col("start_no") != 1) & (F.col("record") != ""))
    if skip_records:
        recs = recs.where(~F.col("record").isin(*skip_records))
    fields = recs.select("file_id", record_fields(F.col("record")).alias("_f"))
    cols = []
    for i, name in enumerate(names):
        value = F.get(F.col("_f"), i)
        parser = types.get(name)
        cols.append((parser(value) if parser else value).alias(name))
    return fields.select("file_id", *cols)


def unparsed_fields(lines: DataFrame, names: list[str], types: dict, skip_records: tuple[str, ...] = (),
                    block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_id, start_no, field, text): fields of ``types`` that hold text but do not parse,
    one row per such field, for the records :func:`typed_records` would return."""
    recs = csv_records(lines, block_lines)
    recs = recs.where((F.col("start_no") != 1) & (F.col("record") != ""))
    if skip_records:
        recs = recs.where(~F.col("record").isin(*skip_records))
    fields = recs.select("file_id", "start_no", record_fields(F.col("record")).alias("_f"))
    checks = []
    for i, name in enumerate(names):
        if name in types:
            raw = F.get(F.col("_f"), i)
            bad = raw.isNotNull() & types[name](raw).isNull()
            checks.append(F.when(bad, F.struct(F.lit(name).alias("field"), raw.alias("text"))))
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return fields.select("file_id", "start_no", F.explode(found).alias("_c")).select(
        "file_id", "start_no", "_c.field", "_c.text")
