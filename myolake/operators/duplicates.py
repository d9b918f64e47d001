"""Entity resolution for CRM records: contact groups and fuzzy duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from myolake.functions.evaluation import evaluate_once
from myolake.functions.text import (
    ascii_lower,
    digits_only,
    fold_case_and_accents,
    null_if_empty,
    strip,
)
from myolake.operators.components import connect_by_keys
from myolake.operators.skew import lookup_join
from myolake.session import materialize, get_shuffle_partitions

_CONTACT_FIELDS = ("email", "phone", "address")
_MATCH_KEY = ["name_key", "detail_key"]

# A contact shared by more names than this belongs to an organization, not a person or household.
_MAX_HOUSEHOLD_NAMES = 8

# Placeholder values entered when the phone or name is missing.
_PLACEHOLDER_PHONE_PATTERN = r"^\d{0,6}$|(\d)\1{6}|1234567"
_PLACEHOLDER_NAMES = ("na", "none", "null", "unknown")

# Minimum length of a generated name variant.
_MIN_VARIANT_LENGTH = 3

# Weak evidence is accepted if at most this many unrelated people are expected to match by chance.
# The prior population is added to the row count to smooth the estimate for small tables.
_MAX_CHANCE_MATCHES = 0.002
_PRIOR_POPULATION = 2500

# Weight of each matching field in the match score. Name similarity (0 to 1) gets the remainder.
_WEIGHTS = {"email": 0.25, "phone": 0.15, "address": 0.1, "age": 0.1}


def build_contact_groups(customers: DataFrame, signals: DataFrame) -> DataFrame:
    """Assign each customer to a group linked by email or phone, with its size and signal count."""
    contacts = posexplode(array(_normalize_email(), _normalize_phone())).alias(
        "kind", "contact"
    )
    contact_keys = customers.select("id", contacts).dropna(subset=["contact"])
    signal_counts = signals.groupBy(col("user_id").alias("id")).count()
    members = materialize(
        customers.join(connect_by_keys(contact_keys, ["kind", "contact"]), "id", "left")
        .join(signal_counts, "id", "left")
        .select(
            col("id").alias("user_id"),
            coalesce("group_id", "id").alias("group_id"),
            coalesce("count", lit(0)).alias("signals"),
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("signals").alias("group_signals")
    )
    return lookup_join(members, groups, ["group_id"], "inner").select(
        "user_id", *groups.columns
    )


def find_probable_duplicates(customers: DataFrame) -> DataFrame:
    """Return each record that is a probable duplicate of an earlier record, `same_as_id`.

    Case, accents, spacing and punctuation are ignored. Names are similar if they differ by one
    typo or in word order. A contact (email, phone or address) is personal unless it is a
    placeholder or is shared by more than `_MAX_HOUSEHOLD_NAMES` names.

    Records are a strong match if they share a personal contact and their names are similar, or
    equal except for a middle name. Strong matches are transitive. Weak matches are not, and
    require ages within a year of each other plus one of the following:
    - the same personal contact, and the same given name or the same initial and family name;
    - similar names, and the same gender and country or any shared contact, if the combination is
      rare enough that unrelated people are unlikely to share it.

    Matching records share a match key, so there is no pairwise comparison and no common name has
    to be skipped. Each record is scored against the record with the lowest id in its group.
    """
    words = regexp_extract_all(
        fold_case_and_accents(col("name")), lit(r"([\p{L}\p{M}]+)")
    )
    # Each record explodes into dozens of keys, so repartition even if one task could read it all.
    people = materialize(
        customers.repartition(
            get_shuffle_partitions(customers.sparkSession), "id"
        ).select(
            "id",
            "name",
            "age",
            when(~array_join(words, "").isin(*_PLACEHOLDER_NAMES, ""), words).alias(
                "words"
            ),
            _normalize_email().alias("email"),
            _normalize_phone().alias("phone"),
            *(
                _normalize_text(name).alias(name)
                for name in ("address", "gender", "country")
            ),
        )
    )
    people = people.dropna(subset=["words"])
    contacts = materialize(_find_shared_contacts(people))
    strong_keys = _build_match_keys(
        contacts.filter("personal"),
        concat(_spelling_variants(), _partial_name_variants()),
    )
    groups = people.select("id").join(
        connect_by_keys(strong_keys, _MATCH_KEY), "id", "left"
    )
    groups = materialize(groups.withColumn("group_id", coalesce("group_id", "id")))
    weak_keys = _build_household_keys(contacts).union(
        _build_rare_keys(people, contacts)
    )
    groups = _merge_groups(groups, materialize(weak_keys))

    duplicates = materialize(
        people.join(groups.filter(col("id") != col("group_id")), "id")
    )
    group_ids = duplicates.select("group_id").distinct()
    canonical = people.select(col("id").alias("group_id"), struct("*").alias("first"))
    pairs = lookup_join(
        duplicates, canonical.join(group_ids, "group_id", "semi"), ["group_id"], "inner"
    )

    similarity = _name_similarity(col("words"), col("first.words"))
    field_matches = {
        c: coalesce(col(c) == col(f"first.{c}"), lit(False)) for c in _WEIGHTS
    }
    field_score = sum(
        weight * field_matches[c].cast("int") for c, weight in _WEIGHTS.items()
    )
    return pairs.select(
        col("id").alias("user_id"),
        col("group_id").alias("same_as_id"),
        "name",
        col("first.name").alias("same_as_name"),
        similarity.alias("name_similarity"),
        *(
            is_match.alias(f"same_{column}")
            for column, is_match in field_matches.items()
        ),
        F.round(field_score + (1 - sum(_WEIGHTS.values())) * similarity, 4).alias(
            "match_score"
        ),
    )


def _find_shared_contacts(people: DataFrame) -> DataFrame:
    """Return each record's contacts that are shared with another record, with a `personal` flag."""
    exploded = posexplode(array(*(_detail_key([name]) for name in _CONTACT_FIELDS)))
    contacts = people.select(
        "id", "words", "age", "phone", exploded.alias("kind", "detail_key")
    )
    contacts = contacts.dropna(subset=["detail_key"])
    shared_contacts = _with_distinct_name_count(contacts)
    is_placeholder = (col("kind") == _CONTACT_FIELDS.index("phone")) & col(
        "phone"
    ).rlike(_PLACEHOLDER_PHONE_PATTERN)
    is_personal = (col("names") <= _MAX_HOUSEHOLD_NAMES) & ~is_placeholder
    return shared_contacts.select(
        "id", "words", "age", "detail_key", is_personal.alias("personal")
    )


def _build_household_keys(contacts: DataFrame) -> DataFrame:
    """Build partial-name match keys for personal contacts with at most two names per age bucket."""
    given_name = get("words", 0)
    family_name = try_element_at("words", lit(-1))
    partial_names = array(
        given_name, concat_ws(" ", left(given_name, lit(1)), family_name)
    )
    candidates = _with_distinct_name_count(
        _explode_age_buckets(contacts.filter("personal"))
    ).filter("names <= 2")
    return _build_match_keys(candidates, _drop_short_variants(partial_names))


def _build_rare_keys(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build match keys for name variants and common details unlikely to co-occur by chance."""
    demographic_key = _detail_key(["gender", "country"]).alias("detail_key")
    non_personal = contacts.filter("NOT personal").drop("personal")
    details = materialize(
        _explode_age_buckets(
            non_personal.union(people.select("id", "words", "age", demographic_key))
        )
    )
    keys = _build_match_keys(details, _drop_short_variants(_spelling_variants()))
    shared_keys = (
        keys.groupBy(_MATCH_KEY).agg(count("*").alias("sharing")).filter("sharing > 1")
    )
    name_keys = _build_match_keys(
        people.withColumn("detail_key", lit(0)), _spelling_variants()
    )
    for key, records in zip(_MATCH_KEY, (name_keys, details)):
        counts = (
            records.groupBy(key).count().filter("count > 1").toDF(key, f"{key}_holders")
        )
        shared_keys = lookup_join(materialize(shared_keys), counts, [key], "inner")
    unrelated_pairs = expr("double(name_key_holders - sharing) * detail_key_holders")
    rare_keys = shared_keys.filter(
        unrelated_pairs <= _MAX_CHANCE_MATCHES * (people.count() + _PRIOR_POPULATION)
    )
    return lookup_join(keys, rare_keys.select(_MATCH_KEY), _MATCH_KEY, "semi").select(
        keys.columns
    )


def _merge_groups(groups: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Merge each group into the lowest group it shares a key with.

    A merge is skipped if its target group itself shares a key with a lower group.
    """
    group_keys = match_keys.join(groups, "id")
    min_groups = group_keys.groupBy(_MATCH_KEY).agg(F.min("group_id").alias("target"))
    candidates = lookup_join(group_keys, min_groups, _MATCH_KEY, "inner").filter(
        "target < group_id"
    )
    merges = materialize(
        candidates.groupBy("group_id").agg(F.min("target").alias("target"))
    )
    direct_merges = lookup_join(
        merges, merges.selectExpr("group_id AS target"), ["target"], "anti"
    )
    joined = lookup_join(groups, direct_merges, ["group_id"], "left")
    return joined.select("id", coalesce("target", "group_id").alias("group_id"))


def _with_distinct_name_count(records: DataFrame) -> DataFrame:
    """Keep records that share a `detail_key`, adding its distinct name count as `names`."""
    name_count = count_distinct(xxhash64(sort_array("words"))).alias("names")
    detail_counts = records.groupBy("detail_key").agg(
        name_count, count("*").alias("holders")
    )
    return lookup_join(
        records, detail_counts.filter("holders > 1"), ["detail_key"], "inner"
    )


def _explode_age_buckets(records: DataFrame) -> DataFrame:
    """Explode each detail into two age buckets, so whole-year ages at most one apart share one."""
    bucket_keys = (xxhash64("detail_key", floor("age") + offset) for offset in (0, 1))
    non_null = records.dropna(subset=["age", "detail_key"])
    return non_null.withColumn("detail_key", explode(array(*bucket_keys)))


def _build_match_keys(records: DataFrame, variants: Column) -> DataFrame:
    """Return a row of `id` and `_MATCH_KEY` for each distinct name variant of each record."""
    exploded = records.withColumn("form", explode(array_distinct(variants)))
    return exploded.select("id", xxhash64("form").alias("name_key"), "detail_key")


def _drop_short_variants(variants: Column) -> Column:
    return F.filter(variants, lambda variant: length(variant) >= _MIN_VARIANT_LENGTH)


def _spelling_variants() -> Column:
    """Return the full name, the name with its words sorted, and its single-letter deletions.

    Names that differ by one substitution, deletion or transposition share one of these variants.
    """

    def generate_deletions(name: Column) -> Column:
        positions = sequence(lit(1), length(name))
        return transform(
            positions, lambda position: overlay(name, lit(""), position, 1)
        )

    full_names = array(array_join("words", ""), array_join(sort_array("words"), ""))
    return concat(
        full_names,
        _drop_short_variants(
            evaluate_once(array_join("words", ""), generate_deletions)
        ),
    )


def _partial_name_variants() -> Column:
    """Return the variants of a name with one word removed and the remaining words sorted.

    The first word and at least one more must remain, since relatives share all but the given name.
    """
    subsets = transform("words", lambda word: array_remove("words", word))
    first_word = get("words", 0)
    valid_subsets = F.filter(
        subsets, lambda s: (size(s) > 1) & array_contains(s, first_word)
    )
    return transform(valid_subsets, lambda s: array_join(sort_array(s), ""))


def _name_similarity(left_words: Column, right_words: Column) -> Column:
    """Return normalized Levenshtein similarity, the higher of original and sorted word order."""
    left_name = array_join(left_words, "")
    right_name = array_join(right_words, "")
    sorted_names = [
        array_join(sort_array(words), "") for words in (left_words, right_words)
    ]
    edit_distance = least(
        levenshtein(left_name, right_name), levenshtein(*sorted_names)
    )
    return 1 - edit_distance / greatest(length(left_name), length(right_name))


def _detail_key(columns: list[str]) -> Column:
    all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return when(all_non_null, xxhash64(lit(",".join(columns)), *columns))


def _normalize_email() -> Column:
    return null_if_empty(ascii_lower(strip(col("email"))))


def _normalize_phone() -> Column:
    return null_if_empty(digits_only(col("phone")))


def _normalize_text(name: str) -> Column:
    return null_if_empty(
        regexp_replace(fold_case_and_accents(col(name)), r"[^\p{L}\p{N}]", "")
    )
