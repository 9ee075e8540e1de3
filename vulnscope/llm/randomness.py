"""Tell random strings from identifiers by the likelihood ratio of two character Markov models.

Samples are labelled, counted and scored with built-in Spark expressions.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    from_json,
    greatest,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    repeat,
    sha2,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from vulnscope.llm.expressions import element_at_or_zero, let

# Characters are numbered from 1. State 0 is the start of a string or an out-of-alphabet character.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Common words in source code identifiers, configuration keys and paths.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute backup block
    buffer build button cache callback check class client column commit config connection context
    controller count create current customer database default delete description display document
    download element error event example exception execute factory field file filter format frame
    function get group handler header helper image index input instance interface item java job json
    key layout length library listener load local manager mapping maximum message method module name
    network number object option output package parameter parser password path policy project
    property provider public query queue reader request resource response result schema search
    security server service session settings size source status storage stream string support system
    table template test thread timeout token type update user utils value version view window worker
""".split()
_SAMPLES_PER_CODE_WORD = 100

# Weight of the unigram prior in each state, in pseudocounts.
_SMOOTHING = 20.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition in random versus non-random strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return ln P(token | random) - ln P(token | non-random)."""
        return aggregate(self._per_character(token), lit(0.0), lambda acc, x: acc + x)

    def best_log_ratio(self, token: Column, min_length: int = 0) -> Column:
        """Return the maximum log ratio over substrings of at least `min_length` characters.

        Only substrings whose running sum stays positive are considered.
        """

        def update(acc: Column, log_ratio: Column) -> Column:
            total = greatest(acc[0] + log_ratio, lit(0.0))
            length = when(total > 0, acc[1] + 1).otherwise(0.0)
            return array(
                total, length, greatest(acc[2], when(length >= min_length, total))
            )

        return aggregate(self._per_character(token), lit([0.0] * 3), update)[2]

    def _per_character(self, token: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return transform(_steps(token), lambda transition: lookup[transition])


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both first-order Markov models to rows of `sample` and `is_random`, ignoring nulls.

    Only one count per label and character pair is collected to the driver.
    """
    transitions = samples.select(
        "is_random", explode(_steps(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    log_probs = zip(
        _transition_log_probabilities(counts[True]),
        _transition_log_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(round(random - non_random, 2) for random, non_random in log_probs)
    )


def build_labelled_samples(
    docs: DataFrame,
    sample_docs: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Generate training rows of `sample` and `is_random` from an unlabelled corpus.

    Non-random samples are words from `sample_docs` documents sampled by id hash, both unchanged and
    combined into identifiers in common naming styles, plus numbers and repeated characters. Random
    samples are digests of those words in the encodings commonly used for secret keys.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled_ids = texts.select("id").orderBy(xxhash64("id")).limit(sample_docs)
    corpus_words = (
        texts.join(broadcast(sampled_ids), "id", "left_semi")
        .select(explode(regexp_extract_all("text", lit(r"\b[A-Za-z]{2,40}\b"), 0)))
        .toDF("word")
        .distinct()
        .select("word", xxhash64("word").alias("seed"))
    )
    code_words = docs.sparkSession.range(
        len(_CODE_WORDS) * _SAMPLES_PER_CODE_WORD
    ).select(_pick_code_word(col("id")).alias("word"), xxhash64("id").alias("seed"))
    word, seed = col("word"), col("seed")
    labelled = [
        (word, False),
        (_synthetic_identifier(word, seed), False),
        (_random_string(seed), True),
    ]
    rows = [
        struct(s.alias("sample"), lit(label).alias("is_random"))
        for s, label in labelled
    ]
    return corpus_words.unionByName(code_words).select(inline(array(*rows)))


def _synthetic_identifier(word: Column, seed: Column) -> Column:
    first = _pick_code_word(xxhash64(seed, lit("partner")))
    second = lower(word)
    number = pmod(seed, lit(10**8)).cast("string")
    fill_char = lit(ALPHABET).substr(
        pmod(seed, lit(len(ALPHABET))).cast("int") + 1, lit(1)
    )
    return _random_choice(
        seed,
        repeat(_random_choice(number, fill_char, second.substr(2, 1)), 12),
        concat(first, initcap(second)),
        concat(initcap(second), initcap(first)),
        concat_ws("_", first, second),
        upper(concat_ws("_", first, second)),
        concat_ws("-", second, first),
        concat_ws("/", second, first),
        concat(first, number.substr(1, 2)),
        _random_choice(
            number, number, concat_ws("-", number.substr(1, 4), number.substr(5, 4))
        ),
    )


def _random_string(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/", "-_")
    case_variants = upper(digest), upper(alphanumeric), lower(alphanumeric)
    return _random_choice(
        seed, digest, base64, url_safe, alphanumeric, *case_variants
    ).substr(1, 20)


def _pick_code_word(index: Column) -> Column:
    words = split(lit(" ".join(_CODE_WORDS)), " ")
    return words[pmod(index, lit(len(_CODE_WORDS))).cast("int")]


def _random_choice(seed: Column, *choices: Column) -> Column:
    return elt((pmod(xxhash64(seed), lit(len(choices))) + 1).cast("int"), *choices)


def _steps(token: Column) -> Column:
    """Return the index of the (previous state, current state) transition for each character."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: element_at_or_zero(states, i - 1) * _NUM_STATES + state,
        )

    chars = split(token, "")
    return let(
        transform(chars, lambda char: position(char, lit(ALPHABET))), encode_transitions
    )


def _transition_log_probabilities(counts: Counter) -> list[float]:
    """Return ln P(next state | state) for every transition, smoothed with a unigram prior."""
    states = range(_NUM_STATES)
    out_counts = [sum(counts[state, other] for other in states) for state in states]
    in_counts = [sum(counts[other, state] for other in states) + 1 for state in states]
    prior = [_SMOOTHING * count / sum(in_counts) for count in in_counts]
    return [
        math.log(
            (counts[state, next_state] + prior[next_state])
            / (out_counts[state] + _SMOOTHING)
        )
        for state in states
        for next_state in states
    ]
