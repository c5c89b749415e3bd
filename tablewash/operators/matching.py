"""Fuzzy matching: vocabulary lookup, top-k similarity self-join and name canonicalisation.

``match_vocabulary`` scores each *distinct* value against a short ordered vocabulary and
joins the mapping back, so the scorer runs once per spelling, not once per row.

``similarity_join`` finds, for every distinct name, the best ``k`` rows of the table whose
token-sorted similarity reaches a threshold, without comparing all pairs:

1. A name's *key* is its whitespace tokens, sorted and joined with single spaces; scores
   depend only on keys. Only the first ``k`` rows of each key (in row order) can ever be
   among anybody's best ``k``, so each key keeps at most ``k`` rows - a window limit that
   Spark applies before the shuffle, so a key holding a third of all rows costs no more
   than any other.
2. A key with ``k`` rows already fills its own top ``k`` at score 100 and needs no search;
   it remains a target for the others.
3. The other keys search with a falling threshold: first for very similar keys, then for less
   similar ones. A key with ``k`` rows at one threshold is finished, as all that it could still
   find ranks behind them. So the more crowded the names are, the less far each has to look.
4. Keys of lengths ``m`` and ``n`` score ``t`` or more if at most ``d = (m + n)(100 - t)/100``
   characters are inserted or deleted between them. They then become equal when the right few
   characters are deleted from both, so short keys meet in an equi-join on what is left of them,
   which only true matches share. Where there are too many such rests, the longer key is cut into
   ``d + 1`` pieces, one of which survives whole; the pigeonhole argument of Pass-Join (Li et al.,
   VLDB 2011) also bounds how far it has moved. Keys then meet on both lengths, the piece's
   number and its text. As the number of pieces grows faster than the length, pairs with a key
   over ``PIECE_LENGTH`` characters meet on rare padded bigrams instead (prefix filtering,
   Chaudhuri et al., ICDE 2006): the bigram multisets share at least
   ``o = ceil((3t - 200)(m + n) / 200) + 1`` occurrences, so with all occurrences ordered rarest
   first two such keys share one of their first ``|bigrams| - o + 1``. That bound needs
   ``t > 200 / 3``; below it, long keys meet on every feasible partner length.
5. Spark's native thresholded Levenshtein distance (never more than the insert/delete distance)
   discards most candidates in the JVM; the survivors get their exact LCS from a vectorised
   scorer and are kept when ``200 * LCS >= t * (m + n)`` holds in exact arithmetic.
6. Matches are expanded to the target keys' rows, ranked by score then row order, and cut
   to ``k`` per key, again with a window limit.

``canonicalize_names`` replaces each name by the spelling that occurs most among its
``k`` best rows (ties go to the best rank): one pass, no transitive closure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.similarity import best_vocabularies_match_udf, best_vocabulary_match_udf, lcs_length_udf, weighted_ratio
from tablewash.functions.text import WHITESPACE_CLASS, col_of
from tablewash.session import materialize

_START, _END = "\u0001", "\u0002"

# Terms and distinct values that one task compares with each other.
TERMS_PER_TASK, VALUES_PER_TASK = 1_000, 10_000

# Keys up to this length are compared piece by piece, longer ones by their rare bigrams.
PIECE_LENGTH = 40
# Keys are compared by what deletions leave of them if that gives at most so many rests.
MOST_RESTS = 400
# Searches before the one at the threshold itself: how far they lie from it on the way to 100.
EARLIER_SEARCHES = (0.5,)


# --------------------------------------------------------------------------- vocabulary


def match_vocabulary(
    df: DataFrame,
    col: str,
    choices: Sequence[str],
    threshold: float = 80.0,
    default: str = "nr",
    out: str | None = None,
    score_col: str | None = None,
) -> DataFrame:
    """Map each value to its best-scoring vocabulary entry, or ``default`` under ``threshold``.

    The first entry with the highest weighted ratio wins, so the order of ``choices``
    matters. A null value gives ``default``. Scoring runs once per distinct value; the
    mapping (one row per spelling) is joined back, which adaptive execution broadcasts
    when it is small.
    """
    target = out or col
    scorer = best_vocabulary_match_udf(list(choices), float(threshold), default)
    mapping = (
        df.select(F.col(col).alias("_value"))
        .filter(F.col("_value").isNotNull())
        .distinct()
        .select("_value", scorer(F.col("_value")).alias("_m"))
        .select("_value", F.col("_m.choice").alias("_choice"), F.col("_m.score").alias("_score"))
    )
    joined = df.join(mapping, df[col] == mapping["_value"], "left")
    result = joined.withColumn(target, F.coalesce(F.col("_choice"), F.lit(default)))
    if score_col:
        result = result.withColumn(score_col, F.col("_score"))
    return result.drop("_value", "_choice", "_score")


def match_term_table(
    df: DataFrame, col: str, terms: DataFrame, threshold: float = 80.0, default: str = "nr", score_col: str | None = None
) -> DataFrame:
    """``match_vocabulary`` with a vocabulary of any length, held as a table ``position, term``.

    Of terms with the highest score the one with the smallest position wins. Up to
    ``TERMS_PER_TASK`` terms go to every task. Beyond that terms and distinct values are dealt into
    blocks, each block of one meets each of the other in a task of its own, and the best of all
    blocks counts.
    """
    terms = terms.select("position", "term").filter("term IS NOT NULL")
    n_terms = terms.count()
    if n_terms <= TERMS_PER_TASK:
        choices = [r["term"] for r in terms.orderBy("position", "term").collect()]
        return match_vocabulary(df, col, choices, threshold, default, score_col=score_col)
    values = df.select(F.col(col).alias("_value")).filter("_value IS NOT NULL").distinct()
    parts = {"terms": -(-n_terms // TERMS_PER_TASK), "values": -(-max(values.count(), 1) // VALUES_PER_TASK)}
    own = lambda c, side: F.pmod(F.xxhash64(c), F.lit(parts[side]))
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts[side] - 1).cast("long")))
    left = values.withColumn("v", own("_value", "values")).withColumn("t", every("terms"))
    right = terms.withColumn("t", own("term", "terms")).withColumn("v", every("values"))

    def best_of_block(values, terms):
        import pandas as pd

        known = sorted(zip(terms["position"], terms["term"]))
        best = [max(((weighted_ratio(v, term), -position, term) for position, term in known), key=lambda b: b[:2]) for v in values["_value"] if known]
        return pd.DataFrame([(v, *b) for v, b in zip(values["_value"], best)], columns=["_value", "score", "place", "term"])

    scored = left.groupBy("v", "t").cogroup(right.groupBy("v", "t")).applyInPandas(best_of_block, "_value string, score double, place long, term string")
    best = scored.groupBy("_value").agg(F.max(F.struct("score", "place", "term")).alias("_best"))
    joined = df.join(best, df[col] == best["_value"], "left")
    result = joined.withColumn(col, F.when(F.col("_best.score") >= threshold, F.col("_best.term")).otherwise(F.lit(default)))
    if score_col:
        result = result.withColumn(score_col, F.col("_best.score"))
    return result.drop("_value", "_best")


def match_vocabularies(
    df: DataFrame,
    vocabularies: dict[str, Sequence[str]],
    threshold: float = 80.0,
    default: str = "nr",
) -> DataFrame:
    """``match_vocabulary`` for several columns at once, scoring all of them in one pass.

    The distinct ``(column, value)`` pairs of every listed column are scored together and
    each column's mapping is joined back; the mappings hold one row per spelling.
    """
    cols = list(vocabularies)
    scorer = best_vocabularies_match_udf({c: list(v) for c, v in vocabularies.items()}, float(threshold), default)
    pairs = (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in cols])).alias("_p"))
        .select("_p._column", "_p._value")
        .filter(F.col("_value").isNotNull())
        .distinct()
    )
    scored = pairs.select("_column", "_value", scorer(F.col("_column"), F.col("_value")).alias("_m")).select(
        "_column", "_value", F.col("_m.choice").alias("_choice")
    )
    scored = materialize(scored)
    out = df
    for c in cols:
        mapping = scored.filter(F.col("_column") == c).select(F.col("_value").alias(f"_v_{c}"), F.col("_choice").alias(f"_c_{c}"))
        out = out.join(mapping, out[c] == F.col(f"_v_{c}"), "left").withColumn(
            c, F.coalesce(F.col(f"_c_{c}"), F.lit(default))
        ).drop(f"_v_{c}", f"_c_{c}")
    return out


def match_ignoring_punctuation(
    df: DataFrame, col: str, terms: DataFrame, out: str, threshold: float = 80.0, default: str = "nr"
) -> DataFrame:
    """Map each value to the term closest to it in letters and digits, so ``PG-13`` gives ``pg13``.

    ``terms`` has ``position, term_id, term``. Case, punctuation and white space are deleted on
    both sides before the insert/delete similarity; text without letters or digits matches
    nothing. Ties go to the smallest position, then ``term_id``. A value without a term at
    ``threshold`` or above, or null, gives ``default``. Each distinct value is scored once.
    """
    bare = lambda c: F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")
    values = df.select(F.col(col).alias("_value")).filter("_value IS NOT NULL").distinct().withColumn("_bare", bare("_value"))
    known = terms.select("position", "term_id", "term", bare("term").alias("_term")).filter("_term <> ''")
    # A value meets only the terms whose length allows the threshold.
    length = F.length("_bare")
    shortest = _min_partner_length(length, threshold)
    longest = F.floor(length * F.lit((200.0 - threshold) / threshold) + F.lit(1e-9))
    values = values.filter("_bare <> ''").withColumn("_length", F.explode(F.sequence(shortest, F.greatest(shortest, longest))))
    scored = values.join(known.withColumn("_length", F.length("_term").cast("bigint")), "_length").withColumn(
        "_score", F.lit(200.0) * lcs_length_udf()(F.col("_bare"), F.col("_term")) / (length + F.col("_length"))
    )
    best = scored.filter(F.col("_score") >= threshold).groupBy("_value").agg(
        F.min_by("term", F.struct(-F.col("_score"), "position", "term_id")).alias("_term")
    )
    return df.join(best, df[col] == best["_value"], "left").withColumn(out, F.coalesce("_term", F.lit(default))).drop("_value", "_term")


# --------------------------------------------------------------------------- similarity join


def token_key(name: Column | str) -> Column:
    """Whitespace tokens of a name, sorted by code point and joined by single spaces."""
    tokens = F.filter(F.split(col_of(name), f"{WHITESPACE_CLASS}+"), lambda t: t != F.lit(""))
    return F.array_join(F.sort_array(tokens), " ")


def _min_partner_length(m: Column, t: float) -> Column:
    """Shortest partner length ``n`` with ``200 * min(m, n) >= t * (m + n)``, rounded down safely."""
    return F.ceil(m * F.lit(t / (200.0 - t)) - F.lit(1e-9))


def _prefix_length(m: Column, t: float) -> Column:
    """Number of rarest bigram occurrences a key of length ``m`` must index."""
    n_min = _min_partner_length(m, t)
    overlap = F.ceil((m + n_min) * F.lit((3.0 * t - 200.0) / 200.0) - F.lit(1e-9)) + 1
    return F.least(m + 1, F.greatest(F.lit(1), m + 2 - overlap))


def _length_compatible(m: Column, n: Column, t: float) -> Column:
    return F.lit(200.0) * F.least(m, n) >= F.lit(t) * (m + n)


# Where piece ``i`` of the longer key begins; piece ``i + 1`` begins where it ends.
_PIECE_START = "int({i} * longer / (edits + 1))"
_PIECE_FROM, _PIECE_TO = _PIECE_START.format(i="i"), _PIECE_START.format(i="(i + 1)")
_PIECES = f"""
    transform(sequence(0, edits), i -> named_struct(
        'no', i, 'piece', substring(key, {_PIECE_FROM} + 1, {_PIECE_TO} - {_PIECE_FROM})))"""
# The places in the shorter key to which piece ``i`` may have moved: at most ``i`` edits lie before
# it and ``edits - i`` after it.
_MOVED_PIECES = f"""
    array_distinct(flatten(transform(sequence(0, edits), i -> transform(
        filter(sequence(-i, i), s -> abs(shorter - longer - s) <= edits - i AND {_PIECE_FROM} + s >= 0 AND {_PIECE_TO} + s <= shorter),
        s -> named_struct('no', i, 'piece', substring(key, {_PIECE_FROM} + s + 1, {_PIECE_TO} - {_PIECE_FROM}))))))"""


# What is left of a key after any ``{deleted}`` of its characters are deleted, from left to right.
_RESTS = """
    transform(array_distinct(transform(
        aggregate(slice(array(1, 2, 3), 1, {deleted}), array(named_struct('rest', key, 'next', 1)), (found, i) -> flatten(
            transform(found, f -> IF(f.next > length(f.rest), array(), transform(sequence(f.next, length(f.rest)),
                at -> named_struct('rest', concat(left(f.rest, at - 1), substring(f.rest, at + 1)), 'next', at)))))),
        f -> f.rest)), r -> named_struct('no', -1, 'piece', r))"""
# The number of ways to delete that many characters from the longer key; over three are too many.
_WAYS = """CASE deleted WHEN 0 THEN 1 WHEN 1 THEN longer WHEN 2 THEN longer * (longer - 1) / 2
    WHEN 3 THEN longer * (longer - 1) * (longer - 2) / 6 END"""


def _pairs_by_pieces(keys: DataFrame, t: float) -> DataFrame:
    """Candidate pairs (``a``, ``b``) of keys up to ``PIECE_LENGTH``, the longer one first.

    At least one key of each pair searches.
    """
    keys = keys.filter(F.col("len").between(1, PIECE_LENGTH))
    shortest = _min_partner_length(F.col("len"), t).cast("int")
    longest = F.least(F.lit(PIECE_LENGTH), F.floor(F.col("len") * F.lit((200.0 - t) / t) + F.lit(1e-9)).cast("int"))

    def pieces(side: DataFrame, name: str, deleted: str, cut: str, roles: str) -> DataFrame:
        most = F.floor((F.col("longer") + F.col("shorter")) * F.lit((100.0 - t) / 100.0) + F.lit(1e-9)).cast("int")
        # The edits between two lengths are even or odd as the sum of the lengths is.
        edits = side.withColumn("_most", most).withColumn("edits", F.expr("_most - (_most + longer + shorter) % 2"))
        edits = edits.filter("edits >= longer - shorter").withColumn("deleted", F.expr("int((edits + longer - shorter) / 2)"))
        # With more edits than characters no piece need survive: all keys of these lengths meet.
        found = F.expr(f"""CASE WHEN {_WAYS} <= {MOST_RESTS} THEN {_RESTS.format(deleted=deleted)}
            WHEN edits < longer THEN {cut} ELSE array(named_struct('no', 0, 'piece', '')) END""")
        found = edits.select(F.struct("key", "len", "searches").alias(name), "longer", "shorter", F.expr(roles).alias("_roles"), F.inline(found))
        return found.withColumn("longer_searches", F.explode("_roles")).drop("_roles")

    longer = keys.select("*", F.col("len").alias("longer"), F.explode(F.sequence(shortest, F.col("len"))).alias("shorter"))
    shorter = keys.select("*", F.col("len").alias("shorter"), F.explode(F.sequence(F.col("len"), longest)).alias("longer"))
    # A longer key that searches meets all shorter ones, any other only those that search.
    a = pieces(longer, "a", "deleted", _PIECES, "array(searches)")
    b = pieces(shorter, "b", "deleted - longer + shorter", _MOVED_PIECES, "IF(searches, array(true, false), array(true))")
    pairs = a.join(b, ["longer", "shorter", "no", "piece", "longer_searches"])
    return pairs.filter("longer > shorter OR a.key < b.key").select("a", "b")


def _pairs_of_long_keys(keys: DataFrame, t: float) -> DataFrame:
    """Candidate pairs (``a``, ``b``) in which at least one key is longer than ``PIECE_LENGTH``."""
    keys = keys.filter(F.col("len") >= _min_partner_length(F.lit(PIECE_LENGTH + 1), t))
    key = F.struct("key", "len", "searches")
    if 3.0 * t > 200.0:
        padded = F.concat(F.lit(_START), F.col("key"), F.lit(_END))
        grams = keys.withColumn("_grams", F.sort_array(F.transform(F.sequence(F.lit(1), F.col("len") + 1), lambda i: F.substring(padded, i, 2))))
        # Repeats of a bigram stand side by side in the sorted list, which numbers them.
        numbered = F.transform("_grams", lambda g, i: F.struct(g.alias("gram"), (i - F.array_position("_grams", g)).alias("occ")))
        occ = grams.select(key.alias("k"), F.inline(numbered))
        freq = occ.groupBy("gram", "occ").agg(F.count(F.lit(1)).alias("df"))
        rarest = Window.partitionBy("k.key").orderBy("df", "gram", "occ")
        prefix = occ.join(freq, ["gram", "occ"]).withColumn("_r", F.row_number().over(rarest)).filter(F.col("_r") <= _prefix_length(F.col("k.len"), t))
        a, b = (prefix.select(F.col("k").alias(side), "gram", "occ") for side in "ab")
        pairs = a.join(b, ["gram", "occ"])
    else:
        longest = F.floor(F.col("len") * F.lit((200.0 - t) / t) + F.lit(1e-9))
        partners = F.explode(F.sequence(_min_partner_length(F.col("len"), t), longest))
        pairs = keys.select(key.alias("a"), partners.alias("_length")).join(keys.select(key.alias("b"), F.col("len").cast("bigint").alias("_length")), "_length")
    return pairs.filter((F.col("a.key") < F.col("b.key")) & (F.greatest("a.len", "b.len") > PIECE_LENGTH)).select("a", "b")


def similar_key_pairs(keys: DataFrame, threshold: float, query_filter: Column | None = None, any_long: bool = True) -> DataFrame:
    """All ordered pairs of distinct keys scoring at least ``threshold`` (over 0), with their score.

    ``keys`` has columns ``key`` and ``len``. ``query_filter`` restricts the left side (the
    keys that search); every key is a target. Returns ``qkey, tkey, score`` without the
    trivial pairs of a key with itself. Each pair is scored once for both directions. The steps
    for keys over ``PIECE_LENGTH`` characters are left out if there are not ``any_long`` ones.
    """
    t = float(threshold)
    # Keys are few and short, but each gives many pieces, so they are dealt to all cores.
    cores = keys.sparkSession.sparkContext.defaultParallelism
    keys = keys.select("key", "len", (F.lit(True) if query_filter is None else query_filter).alias("searches")).repartition(cores, "key")
    # The thresholded Levenshtein check runs in the join's own tasks, before repeated pairs
    # (one per shared piece) are removed, so only surviving pairs are shuffled.
    total = F.col("a.len") + F.col("b.len")
    pairs = _pairs_by_pieces(keys, t)
    if any_long:
        pairs = pairs.unionByName(_pairs_of_long_keys(keys, t))
    cand = (
        pairs.filter((F.col("a.searches") | F.col("b.searches")) & _length_compatible(F.col("a.len"), F.col("b.len"), t))
        .withColumn("_most", F.floor(total * F.lit((100.0 - t) / 100.0) + F.lit(1e-9)).cast("int"))
        .filter("levenshtein(a.key, b.key, _most) >= 0")
        .select("a", "b")
        .distinct()
    )
    scored = cand.withColumn("_lcs", lcs_length_udf()(F.col("a.key"), F.col("b.key"))).filter(F.lit(200.0) * F.col("_lcs") >= F.lit(t) * total)
    directions = F.array(*[
        F.struct(F.col(f"{q}.key").alias("qkey"), F.col(f"{to}.key").alias("tkey"), F.col(f"{q}.searches").alias("searches")) for q, to in ("ab", "ba")
    ])
    both = scored.select((F.lit(200.0) * F.col("_lcs") / total).alias("score"), F.inline(directions))
    return both.filter("searches").select("qkey", "tkey", "score")


def _keyed_rows(df: DataFrame, name_col: str, order_col: str, k: int) -> tuple[DataFrame, DataFrame]:
    rows = (
        df.select(F.col(name_col).alias("name"), F.col(order_col).alias("row_id"))
        .filter(F.col("name").isNotNull())
        .withColumn("key", token_key(F.col("name")))
    )
    first_k = (
        rows.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy("row_id")))
        .filter(F.col("_r") <= k)
        .drop("_r")
    )
    # At most k rows per distinct key: small, and read by the key table, the bigram index
    # and the candidate expansion, so it is computed once and checkpointed.
    return rows, materialize(first_k)


def _pairs_with_falling_threshold(keys: DataFrame, threshold: float, k: int) -> DataFrame:
    """``qkey, tkey, score``: for each key with under ``k`` rows, enough others to fill its best ``k``.

    A key that has ``k`` rows at one threshold keeps what it found there and is not searched for at
    the next. All its pairs down to that threshold are there, so ties are complete.
    """
    any_long = keys.filter(F.col("len") > PIECE_LENGTH).limit(1).count() > 0
    keys, done = keys.withColumn("searches", F.col("n_rows") < F.lit(k)), []
    for part in EARLIER_SEARCHES:
        pairs = materialize(similar_key_pairs(keys, threshold + part * (100.0 - threshold), F.col("searches"), any_long))
        rows = keys.select(F.col("key").alias("tkey"), "n_rows")
        found = pairs.join(rows, "tkey").groupBy(F.col("qkey").alias("key")).agg(F.sum("n_rows").alias("_found"))
        keys = materialize(keys.join(found, "key", "left").withColumn("_full", F.coalesce("_found", F.lit(0)) + F.col("n_rows") >= k).drop("_found"))
        done.append(pairs.join(keys.filter("searches AND _full").select(F.col("key").alias("qkey")), "qkey", "left_semi"))
        keys = keys.withColumn("searches", F.expr("searches AND NOT _full")).drop("_full")
    pairs = similar_key_pairs(keys, threshold, F.col("searches"), any_long)
    for earlier in done:
        pairs = pairs.unionByName(earlier)
    return pairs


def _best_rows_per_key(first_k: DataFrame, threshold: float, k: int) -> DataFrame:
    """``key, rank, match_row_id, match_name, score`` for every key, ``rank`` 1..k."""
    keys = materialize(first_k.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("len", F.length("key")))
    pairs = _pairs_with_falling_threshold(keys, threshold, k)
    own = keys.select(F.col("key").alias("qkey"), F.col("key").alias("tkey"), F.lit(100.0).alias("score"))
    return _best_rows(own.unionByName(pairs), first_k, k)


def _best_rows(matches: DataFrame, first_k: DataFrame, k: int) -> DataFrame:
    """``key, rank, match_row_id, match_name, score``: the best ``k`` rows of the keys matched with each key."""
    targets = first_k.select(F.col("key").alias("tkey"), F.col("row_id").alias("match_row_id"), F.col("name").alias("match_name"))
    cand = matches.join(targets, on="tkey")
    w = Window.partitionBy("qkey").orderBy(F.col("score").desc(), F.col("match_row_id").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("qkey").alias("key"), F.col("rank").cast("int").alias("rank"), "match_row_id", "match_name", "score")
    )


def _most_frequent(best: DataFrame) -> DataFrame:
    """``key, canonical``: the spelling that most of a key's best rows have; ties go to the best rank."""
    votes = best.groupBy("key", "match_name").agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank"))
    return votes.groupBy("key").agg(F.max_by("match_name", F.struct(F.col("votes"), (-F.col("best_rank")).alias("r"))).alias("canonical"))


def vote_for_names(matches: DataFrame, first_k: DataFrame, k: int) -> DataFrame:
    """``key, canonical`` from matches ``qkey, tkey, score``, each key's match with itself included."""
    return _most_frequent(_best_rows(matches, first_k, k))


def similarity_join(
    df: DataFrame, name_col: str, order_col: str, threshold: float = 85.0, k: int = 5
) -> DataFrame:
    """For each distinct non-null name, its best ``k`` rows by token-sorted similarity.

    Returns ``name, rank, match_row_id, match_name, score``: every row whose score against
    the name reaches ``threshold`` is a candidate, ranked by score descending then by
    ``order_col``; each name matches its own rows at 100. Nothing qualifying is dropped by
    the pruning, which is exact (see the module notes).
    """
    rows, first_k = _keyed_rows(df, name_col, order_col, k)
    best = _best_rows_per_key(first_k, threshold, k)
    names = rows.select("name", "key").distinct()
    return names.join(best, on="key").select("name", "rank", "match_row_id", "match_name", "score")


def canonical_name_mapping(
    df: DataFrame, name_col: str, order_col: str, threshold: float = 85.0, k: int = 5
) -> DataFrame:
    """``name, canonical``: the spelling occurring most among the name's best ``k`` rows.

    Ties go to the spelling with the best rank. Computed once per key and shared by all
    names with that key.
    """
    rows, first_k = _keyed_rows(df, name_col, order_col, k)
    best = _best_rows_per_key(first_k, threshold, k)
    winner = _most_frequent(best)
    names = rows.select("name", "key").distinct()
    return names.join(winner, on="key").select("name", "canonical")


def canonicalize_names(
    df: DataFrame,
    name_col: str,
    order_col: str,
    threshold: float = 85.0,
    k: int = 5,
    out: str | None = None,
) -> DataFrame:
    """Replace each name by its canonical spelling (``canonical_name_mapping``); nulls stay."""
    mapping = canonical_name_mapping(df, name_col, order_col, threshold, k)
    target = out or name_col
    joined = df.join(mapping.withColumnRenamed("name", "_name"), df[name_col] == F.col("_name"), "left")
    return joined.withColumn(target, F.col("canonical")).drop("_name", "canonical")
