"""Lexicon-based compound sentiment score of post text, as a Spark join plan.

Rules (the published VADER heuristics, with valences from a lexicon table and
modifier words from a modifier table):

* tokens: split on white space, strip ASCII punctuation from both ends unless
  fewer than two characters would remain, drop one-character tokens;
* a token's valence is the lexicon valence of its lower-cased form (0 if
  absent; modifier words are never scored);
* capitals: when the text mixes all-caps and other cased tokens, an all-caps
  token's valence moves ``caps_boost`` away from zero;
* degree: each booster or dampener among the three preceding tokens adds
  ``scalar * sign(valence)`` weighted 1, 0.95, 0.9 by distance;
* negation: each negator among the three preceding tokens multiplies by its
  scalar;
* contrast: valences before the first contrast word weigh 0.5, after it 1.5;
* the sum gets 0.292 per '!' (at most four) towards its sign and is
  normalised to ``s / sqrt(s^2 + 15)``, rounded half away from zero.

Plan: the lexicon and the modifier words are one small constant table, which
every task looks tokens up in, so a text is scored within its row and nothing is
shuffled.  A table of more than ``LARGEST`` words is joined with the tokens
instead; then only numbers are added up by row, and joined back to it.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORER, ScorerSettings
from ..functions.parsing import split_ws, strip_ws

#: Words of a lexicon that tasks can look up without a join.
LARGEST = 100_000


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per normalised token (trimmed, lower case) with the mean valence."""
    token = F.lower(strip_ws("token"))
    return (
        lexicon.select(token.alias("token"), F.col("valence").cast("double").alias("valence"))
        .filter(F.col("token") != F.lit(""))
        .groupBy("token")
        .agg(F.avg("valence").alias("valence"), F.count(F.lit(1)).alias("source_rows"))
    )


def load_modifiers(modifiers: DataFrame) -> DataFrame:
    """Modifier words, normalised like lexicon tokens."""
    token = F.lower(strip_ws("token"))
    return (
        modifiers.select(token.alias("token"), F.lower(strip_ws("kind")).alias("kind"), F.col("scalar").cast("double").alias("scalar"))
        .filter(F.col("token") != F.lit(""))
        .dropDuplicates(["token"])
    )


def tokens(text: Column | str) -> Column:
    """Scorer tokens of a text, in order."""
    t = F.col(text) if isinstance(text, str) else text

    def strip(raw: Column) -> Column:
        inner = F.transform(raw, lambda tok: F.btrim(tok, F.lit(string.punctuation)))
        return F.zip_with(raw, inner, lambda tok, bare: F.when(F.length(bare) < 2, tok).otherwise(bare))

    return F.filter(_once(split_ws(F.coalesce(t, F.lit(""))), strip), lambda x: F.length(x) > 1)


def _is_all_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def exclamations(text: Column | str) -> Column:
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))


@dataclass(frozen=True)
class WordTable:
    """What is known of each word: (token, valence, kind, scalar); and the same as a constant if it is small."""

    words: DataFrame
    constant: Column | None
    buckets: int

    def look_up(self, token: Column) -> Column:
        """The struct of a lower-case token, null for an unknown one."""
        bucket = F.get(self.constant, F.pmod(F.xxhash64(token), F.lit(self.buckets)).cast("int"))
        return F.get(F.filter(bucket, lambda word: word["token"] == token), F.lit(0))


def scorer_tables(lexicon: DataFrame, modifiers: DataFrame, largest: int = LARGEST) -> WordTable:
    """The lexicon and the modifiers as one table.

    Load it once and pass it on to score many inputs, for example every
    micro-batch of a stream.
    """
    mods = load_modifiers(modifiers)
    # Modifier words give 0 even if the lexicon lists them.
    lex = load_lexicon(lexicon).join(mods, "token", "left_anti").where("valence IS NOT NULL")
    words = lex.select("token", "valence").unionByName(mods, allowMissingColumns=True)
    held = words.select("*", F.xxhash64("token").alias("hash")).limit(largest + 1).collect()
    if len(held) > largest:
        return WordTable(words, None, 0)
    table: list[list[dict]] = [[] for _ in range(max(1, len(held)))]
    for *word, hash_ in held:
        table[hash_ % len(table)].append(dict(zip(words.columns, word)))
    schema = "array<array<struct<token: string, valence: double, kind: string, scalar: double>>>"
    return WordTable(words, F.from_json(F.lit(json.dumps(table)), schema), len(table))


def score_texts(
    rows: DataFrame, key: Sequence[str], tables: WordTable, text: str = "text", settings: ScorerSettings = DEFAULT_SCORER
) -> DataFrame:
    """`rows` with the `score` of their text; no two rows share `key`."""
    if tables.constant is not None:
        total = _once(tokens(text), lambda toks: _summed_in_row(toks, tables, settings))
        # Unpacked from an array of one, so that no later filter or expression computes the row again.
        row = F.struct(*map(F.col, rows.columns), _compound(total, text, settings).alias("score"))
        return rows.select(F.inline(F.array(row)))
    summed = _summed_by_join(rows, key, tables.words, text, settings)
    return summed.select(*rows.columns, _compound(F.col("_sum"), text, settings).alias("score"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row however often it is used, inside functions of arrays too."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _compound(total: Column, text: str, settings: ScorerSettings) -> Column:
    """The score in [-1, 1] of a sum of weighted valences."""
    bangs = F.least(exclamations(text), F.lit(settings.max_exclamations)) * settings.exclamation_boost
    # Valences that cancel out leave a rounding error, which must not count as a mood.
    loud = _once(F.round(total, 10), lambda s: s + F.signum(s) * bangs)
    return _once(loud, lambda s: F.round(s / F.sqrt(s * s + settings.normalization_alpha), settings.places))


def _summed_in_row(toks: Column, tables: WordTable, settings: ScorerSettings) -> Column:
    """The sum of the weighted valences of `toks`, which are looked up in the constant table."""

    def add_up(known: Column, caps_mixed: Column, contrast_at: Column) -> Column:
        def part(word: Column, i: Column) -> Column:
            before = [F.get(known, i - d) for d in (1, 2, 3)]
            weighted = _contribution(word["valence"], F.get(toks, i), i, before, caps_mixed, contrast_at, settings)
            return F.when(word["valence"].isNotNull(), weighted).otherwise(0.0)

        return F.aggregate(F.transform(known, part), F.lit(0.0), lambda total, x: total + x)

    def with_known(known: Column) -> Column:
        contrast = F.array_position(F.transform(known, lambda word: F.coalesce(word["kind"], F.lit(""))), "contrast")
        whole = F.struct(_caps_mixed(toks).alias("caps"), (F.nullif(contrast, F.lit(0)) - 1).alias("contrast"))
        return _once(whole, lambda text: add_up(known, text["caps"], text["contrast"]))

    return _once(F.transform(F.transform(toks, F.lower), tables.look_up), with_known)


def _caps_mixed(toks: Column) -> Column:
    """Whether a text has tokens that are not in capitals, so that an all-caps token stands out."""
    return F.exists(toks, lambda x: x != F.upper(x))


def _summed_by_join(rows: DataFrame, key: Sequence[str], words: DataFrame, text: str, settings: ScorerSettings) -> DataFrame:
    """Each row with the `_sum` of its weighted valences; tokens meet the words in joins and leave only numbers."""
    read = rows.select(*key, tokens(text).alias("_toks"))
    found = read.select(*key, F.posexplode("_toks").alias("_at", "_token"), "_toks")
    found = found.join(words.withColumnRenamed("token", "_known"), F.lower("_token") == F.col("_known"))
    contrasts = found.where("kind = 'contrast'").groupBy(*key).agg(F.min("_at").alias("_contrast_at"))
    hits = found.where("valence IS NOT NULL").select(
        *key, "_at", "_token", "valence", _caps_mixed(F.col("_toks")).alias("_caps_mixed"),
        *[F.lower(F.get("_toks", F.col("_at") - d)).alias(f"_before{d}") for d in (1, 2, 3)],
    )
    for d in (1, 2, 3):
        modifier = words.select(F.col("token").alias(f"_word{d}"), F.struct("kind", "scalar").alias(f"_modifier{d}"))
        hits = hits.join(modifier, F.col(f"_before{d}") == F.col(f"_word{d}"), "left")
    before = [F.col(f"_modifier{d}") for d in (1, 2, 3)]
    part = _contribution(*map(F.col, ("valence", "_token", "_at")), before, F.col("_caps_mixed"), F.col("_contrast_at"), settings)
    sums = hits.join(contrasts, list(key), "left").groupBy(*key).agg(F.sum(part).alias("_found"))
    return rows.join(sums, list(key), "left").withColumn("_sum", F.coalesce("_found", F.lit(0.0)))


def _contribution(
    valence: Column,
    token: Column,
    at: Column,
    before: Sequence[Column],
    caps_mixed: Column,
    contrast_at: Column,
    settings: ScorerSettings,
) -> Column:
    """Weighted valence of a token, given what is known of the words one, two and three places `before` it."""
    own = valence + F.when(caps_mixed & _is_all_caps(token), F.signum(valence) * settings.caps_boost).otherwise(0.0)
    degree = F.lit(0.0)
    negation = F.lit(1.0)
    for word, weight in zip(before, settings.distance_weights):
        # A modifier without a scalar changes nothing.
        kind, scalar = word["kind"], word["scalar"]
        degree = degree + F.when(kind.isin("booster", "dampener") & scalar.isNotNull(), scalar * weight).otherwise(0.0)
        negation = negation * F.when((kind == F.lit("negator")) & scalar.isNotNull(), scalar).otherwise(1.0)
    contrast = (
        F.when(contrast_at.isNull(), F.lit(1.0))
        .when(at < contrast_at, F.lit(settings.contrast_before))
        .when(at > contrast_at, F.lit(settings.contrast_after))
        .otherwise(F.lit(0.0))
    )
    return (own + degree * F.signum(own)) * negation * contrast


def label(score: Column | str, upper: bool = False) -> Column:
    """positive from +0.05, negative to -0.05 (both inclusive), else neutral."""
    from ..config import NEGATIVE, NEGATIVE_TO, NEUTRAL, POSITIVE, POSITIVE_FROM

    s = F.col(score) if isinstance(score, str) else score
    out = (
        F.when(s >= F.lit(POSITIVE_FROM), F.lit(POSITIVE))
        .when(s <= F.lit(NEGATIVE_TO), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )
    return F.upper(out) if upper else out
