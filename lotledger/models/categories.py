"""Unsupervised discovery of spend categories from contract titles.

A title names an action, a subject, and a place or time: "Mejora de redes de datos en el campus".
Its category is the subject. Action words and multi-word subjects (collocations) are learnt from
bigram counts over all clauses of all distinct titles. Rare words are not dropped from the
vocabulary, and the number of categories is determined by the data.

The subject comes from the first clause that is not a lead-in. Lead-ins are also learnt:
"Póliza para ..." precedes things that other titles purchase, whereas "Vacunas para ..."
precedes places.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import max_by_weight, row_count, sum_columns
from lotledger.functions.keys import fingerprint
from lotledger.operators.joins import null_safe_join
from lotledger.operators.ranking import with_share_of_total
from lotledger.parallel import over_all_cores
from lotledger.scratch import materialize

UNCATEGORISED = "(sin categoría)"

# Generic procurement action words that do not identify the purchase. Others are learnt from data.
PROCUREMENT_STOP_WORDS = """
    acuerdo adquisición alquiler apoyo asistencia compra contratación contrato coordinación dotación
    ejecución encargo entrega expediente gasto gestión lote obra obras pedido prestación propuesta
    refuerzo reposición servicio servicios suministro suministros urgente
""".split()
# Prepositions that end the subject and start a clause of place, time or manner.
_CLAUSE_DELIMITER_WORDS = (
    "con desde durante en entre hasta mediante para por según sin".split()
)

# An action word nearly always starts a phrase, and no single next word follows it in half or more
# of those phrases.
_ACTION_MIN_LEADING_SHARE = 0.9
_ACTION_MAX_NEXT_WORD_SHARE = 0.5
# A collocation occurs at least twice, and in at least this share of its rarer word's occurrences.
_COLLOCATION_MIN_SHARE = 1 / 3
# A phrase is a lead-in if it introduces a purchase in at least this share of its occurrences.
_LEAD_IN_MIN_SHARE = 0.5


def spend_categories(lots: DataFrame) -> DataFrame:
    """Return one row per category with an example title, title and lot counts, and total spend.

    Each lot belongs to exactly one category. Titles with no subject go to ``(sin categoría)``.
    """
    totals = materialize(
        categorise_titles(lots)
        .groupBy("category")
        .agg(
            max_by_weight(C.TITLE, "lots").alias("example_title"),
            F.count(C.TITLE).alias("titles"),
            *sum_columns("lots", C.TOTAL),
        )
    )
    return with_share_of_total(totals, C.TOTAL)


def categorise_titles(lots: DataFrame) -> DataFrame:
    """Return each distinct title with its lot count, total spend and subject as ``category``."""
    titles = materialize(
        lots.groupBy(C.TITLE)
        .agg(row_count("lots"), *sum_columns(C.TOTAL))
        .withColumn("title_key", fingerprint(C.TITLE))
    )
    clauses = materialize(_split_into_clauses(over_all_cores(titles, "title_key")))
    subjects = _select_title_subjects(
        null_safe_join(clauses, _find_subject_spans(clauses), ["phrase"])
    )
    return null_safe_join(titles, subjects, ["title_key"], "left").select(
        C.TITLE,
        "lots",
        C.TOTAL,
        coalesce("subject", lit(UNCATEGORISED)).alias("category"),
    )


def _split_into_clauses(titles: DataFrame) -> DataFrame:
    """Return one row per clause that has content ``words``, with its ``position`` and prefix flags.

    * ``bought``: the words are the object of an action, as in "compra de vacunas".
    * ``qualify``: the words modify the action, as in "contrato menor".
    * ``restarts``: the clause starts a new sentence with an action word.
    """

    def build_word_pattern(*words: str) -> str:
        return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"

    stop_words = StopWordsRemover.loadDefaultStopWords("spanish")
    action_re = build_word_pattern(*PROCUREMENT_STOP_WORDS)
    delimiter_re = build_word_pattern(*_CLAUSE_DELIMITER_WORDS)
    skip_re = build_word_pattern(
        *stop_words, *PROCUREMENT_STOP_WORDS, *_CLAUSE_DELIMITER_WORDS, r"\p{L}"
    )
    clause_re = rf"((?:\P{{L}}|{skip_re})*+)((?:[^\p{{L}},;:.(|]|(?!{delimiter_re})\p{{L}}++)*+)"
    prefixes, bodies = (
        regexp_extract_all(lower(C.TITLE), lit(clause_re), i) for i in (1, 2)
    )
    parts = arrays_zip(prefixes, bodies).cast(
        "array<struct<opening: string, body: string>>"
    )
    prefix = col("part.opening")
    words = regexp_extract_all("part.body", lit(r"\p{L}{2,}"), 0)
    ends_with_action = prefix.rlike(rf"{action_re}\P{{L}}*+$")
    return (
        titles.select("title_key", posexplode(parts).alias("position", "part"))
        .select(
            "title_key",
            "position",
            F.filter(words, lambda word: ~word.isin(stop_words)).alias("words"),
            (prefix.rlike(action_re) & ~ends_with_action).alias("bought"),
            prefix.rlike(rf"{action_re}\s++$").alias("qualify"),
            prefix.rlike(rf"^[:.]\P{{L}}*+{action_re}").alias("restarts"),
        )
        .filter(size("words") > 0)
        .withColumn("phrase", fingerprint("words"))
    )


def _select_title_subjects(clauses: DataFrame) -> DataFrame:
    """Return the ``subject`` of each title's first candidate clause that is not a lead-in."""
    clauses = materialize(_with_clause_context(clauses))
    known_subjects = materialize(_find_purchased_subjects(clauses)).withColumn(
        "known", lit(True)
    )
    candidates = null_safe_join(
        clauses.filter("is_candidate"), known_subjects, ["subject"], "left"
    )
    known_next_subjects = known_subjects.toDF("next_subject", "next_known")
    candidates = null_safe_join(
        candidates, known_next_subjects, ["next_subject"], "left"
    )
    candidates = materialize(candidates.fillna(False, ["known", "next_known"]))
    lead_ins = _find_lead_in_phrases(candidates).withColumn("is_lead_in", lit(True))
    introduces_purchase = isnotnull("is_lead_in") | (col("announces") & ~col("known"))
    return (
        null_safe_join(candidates, lead_ins, ["phrase"], "left")
        .filter(~(col("may_lead") & introduces_purchase))
        .groupBy("title_key")
        .agg(min_by("subject", "position").alias("subject"))
    )


def _with_clause_context(clauses: DataFrame) -> DataFrame:
    """Derive each clause's ``subject`` and context columns from the other clauses in its title.

    ``is_candidate`` is true unless an earlier clause names the purchase. ``announces`` is true if
    the wording alone suggests that a later clause names it.
    """
    title_window = Window.partitionBy("title_key").orderBy("position")
    preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)

    def next_value(col_name: str) -> Column:
        return lead(col_name).over(title_window)

    subject = array_join(
        F.slice("words", col("first") + 1, expr("last - first + 1")), " "
    )
    is_purchase = col("bought") | (col("first") > 0)
    may_be_lead_in = ~col("bought") & isnotnull(next_value("position"))
    action_follows = next_value("bought") & (col("qualify") | next_value("restarts"))
    return clauses.withColumns({"subject": subject, "bought": is_purchase}).select(
        "title_key",
        "position",
        "phrase",
        "subject",
        "bought",
        next_value("phrase").alias("next_phrase"),
        next_value("subject").alias("next_subject"),
        (count_if("bought").over(preceding_window) == 0).alias("is_candidate"),
        may_be_lead_in.alias("may_lead"),
        (may_be_lead_in & (col("only_act") | action_follows)).alias("announces"),
    )


def _find_purchased_subjects(clauses: DataFrame) -> DataFrame:
    """Return subjects that occur more often as a purchase than as the place or time of one."""
    purchases = clauses.filter(col("is_candidate") & col("bought"))
    votes = purchases.selectExpr(
        "stack(2, subject, 1, next_subject, -1) AS (subject, votes)"
    )
    return (
        votes.groupBy("subject")
        .agg(*sum_columns("votes"))
        .filter("votes > 0")
        .select("subject")
    )


def _find_lead_in_phrases(candidates: DataFrame) -> DataFrame:
    """Return each ``phrase`` that usually introduces a purchase, directly or via other lead-ins.

    Iterates to a fixed point, so chains of any length are resolved.
    """
    is_direct = col("next_known") | (col("announces") & ~col("known"))
    transitions = materialize(
        candidates.groupBy(
            "phrase", "next_phrase", "may_lead", is_direct.alias("direct")
        ).agg(row_count("uses"))
    )
    introduces_purchase = col("may_lead") & (col("direct") | isnotnull("chained"))
    share = F.sum(when(introduces_purchase, col("uses"))) / F.sum("uses")
    lead_ins = transitions.select("phrase").limit(0)
    count = 0
    while True:
        next_lead_ins = lead_ins.toDF("next_phrase").withColumn("chained", lit(True))
        lead_ins = materialize(
            null_safe_join(transitions, next_lead_ins, ["next_phrase"], "left")
            .groupBy("phrase")
            .agg(share.alias("share"))
            .filter(col("share") >= _LEAD_IN_MIN_SHARE)
            .select("phrase")
        )
        previous_count, count = count, lead_ins.count()
        if count == previous_count:
            return lead_ins


def _find_subject_spans(clauses: DataFrame) -> DataFrame:
    """Return the indices of the ``first`` and ``last`` subject word for each ``phrase``.

    ``only_act`` is true if the phrase consists of a single action word.
    """
    bigrams = materialize(
        clauses.groupBy("phrase", "words")
        .agg(count_distinct("title_key").alias("titles"))
        .selectExpr(
            "phrase",
            "titles",
            "inline(transform(words, (word, place) -> (word, place, get(words, place + 1))))"
            " AS (word, place, next)",
        )
    )
    is_leading_action = (col("place") == 0) & col("is_act")
    is_action_prefix = is_leading_action & isnotnull("next")
    return (
        null_safe_join(bigrams, _classify_bigrams(bigrams), ["word", "next"])
        .groupBy("phrase")
        .agg(
            F.max(is_action_prefix.cast("int")).alias("first"),
            F.min(when(~is_action_prefix & ~col("is_bound"), col("place"))).alias(
                "last"
            ),
            F.max(is_leading_action & isnull("next")).alias("only_act"),
        )
    )


def _classify_bigrams(bigrams: DataFrame) -> DataFrame:
    """Flag action words (``is_act``) and collocations (``is_bound``) per ``word`` and ``next``."""
    leading_titles = when(
        (col("place") == 0) & isnotnull("next"), col("titles")
    ).otherwise(0)
    bigram_counts = materialize(
        bigrams.groupBy("word", "next").agg(
            *sum_columns("titles"), F.sum(leading_titles).alias("opens")
        )
    )
    total_count = F.sum("titles")
    leading_count = F.sum("opens")
    is_action = (leading_count >= _ACTION_MIN_LEADING_SHARE * total_count) & (
        F.max("opens") < _ACTION_MAX_NEXT_WORD_SHARE * leading_count
    )
    word_stats = bigram_counts.groupBy("word").agg(
        total_count.alias("uses"), is_action.alias("is_act")
    )
    next_word_counts = word_stats.select("word", "uses").toDF("next", "next_uses")
    min_count = greatest(lit(2), _COLLOCATION_MIN_SHARE * least("uses", "next_uses"))
    is_collocation = isnotnull("next") & (col("titles") >= min_count)
    joined = null_safe_join(
        null_safe_join(bigram_counts, word_stats, ["word"]),
        next_word_counts,
        ["next"],
        "left",
    )
    return joined.select("word", "next", "is_act", is_collocation.alias("is_bound"))
