"""Replace personal data (PII) with surrogates, using only DataFrame functions.

Each distinct entity in the corpus maps to one surrogate of the same type, derived from a secret key. A
surrogate that collides with another surrogate or with a real entity in the corpus is regenerated. Mentions
of the same entity therefore still match, and different entities stay distinct, within and across documents.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm import names
from feedgate.llm.text import join_as_struct, document_key, let
from feedgate.storage import materialize

SECRET_CONFIG_KEY = "spark.feedgate.pii.secret"
# After this many collisions, assume the format is running out of values and generate longer surrogates.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api_key|apikey|api-key|access_key"
_SECRET_PREFIX = rf"(?i:{_SECRET_NAMES})[\"']?[ \t]{{0,3}}[=:][ \t]{{0,3}}[\"']?"
_HEX = r"\p{XDigit}"
_IPV6_GROUP = rf"(?::{_HEX}{{1,4}})"
_STREET = {
    language: f"(?:{'|'.join(words)})" for language, words in names.STREET_WORDS.items()
}
_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){0,2}"
_PARTICLES = r"(?:de la |de l'|des |del |du |de )?"
_HOUSE_NUMBER = r"\d{1,4}[a-z]?(?![ .,-]\d)"
# Matches the street type within an address.
_STREET_TYPE = rf"(?<= ){_STREET['en']}$|{_STREET['de']}(?= \d)|(?<!\S)(?:{_STREET['fr']}|{_STREET['es']}) {_PARTICLES}"

# In order of precedence. Every quantifier is bounded or ends its match, so matching is linear in text length.
PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\p{M}\d._%+-]{0,63}+@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "access_key": r"(?:AKIA|ASIA)[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36}",
    # A password may be a plain word. After "secret" or "token", a plain word is more likely prose.
    "secret": (
        rf"{_SECRET_PREFIX}(?=[^\s\"',;]{{0,200}}[\d_!@#$%&*+/])[^\s\"',;]{{5,}}[^\s\"',;.]"
        rf"|(?=[pP]){_SECRET_PREFIX}\p{{L}}[\p{{L}}-]{{5,}}+"
    ),
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,6}}:{_IPV6_GROUP}{{1,6}})",
    "mac": rf"(?<!\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]{_HEX})",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}|\d{15,16})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}"
    ),
    "street": (
        rf"\d{{1,5}},? (?:{_STREET_NAME} {_STREET['en']}|{_STREET['fr']} {_PARTICLES}{_STREET_NAME})"
        rf"|(?=\p{{Lu}}\p{{Ll}}{{2,40}}+ \d)\p{{L}}{{3,30}}{_STREET['de']} {_HOUSE_NUMBER}"
        rf"|{_STREET['es']} {_PARTICLES}{_STREET_NAME},? {_HOUSE_NUMBER}"
    ),
}
NUMERIC_TYPES = ("card", "national_id", "phone")
HEX_ADDRESS_TYPES = ("ipv6", "mac")
NAME_TYPES = ("given_name", "family_name")

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_GIVEN_NAMES = [name for group in names.GIVEN_NAMES.values() for name in group]
_NAME_PART = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
_UPPERCASE_NAME_PART = r"\p{Lu}(?:'\p{Lu})?\p{Lu}{1,40}+(?:-\p{Lu}{2,40}+)?"
_GIVEN = f"(?:{'|'.join(_GIVEN_NAMES)})"
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:(?:{'|'.join(names.PARTICLES)}) ){{0,2}}"
# Match "Family, Given" only mid-sentence, or where the given name ends a phrase that is not a greeting.
_FAMILY_FIRST = (
    rf"(?={_NAME_PART}, \p{{Lu}})(?:(?<=\p{{Ll}} ){_NAME_PART}, {_GIVEN}(?! \p{{Lu}}\p{{Ll}})"
    rf"|(?!(?:{'|'.join(names.GREETINGS)}),){_NAME_PART}, {_GIVEN}(?! \p{{L}}{{2}}))"
)
_PERSON = (
    rf"(?=\p{{Lu}})(?:(?:(?:{'|'.join(names.TITLES)})\.?|{_GIVEN})(?:{_NAME_SEPARATOR}{_NAME_PART}){{1,4}}"
    rf"|(?=\p{{Lu}}{{2}}){_GIVEN.upper()}(?:{_NAME_SEPARATOR}{_UPPERCASE_NAME_PART}){{1,3}}|{_FAMILY_FIRST})"
)
_ANY_MENTION = f"{_START}(?:{_ENTITY}|{_PERSON}){_END}"


def replace_personal_data(
    docs: DataFrame, secret: str | None = None, count_column: str | None = "n_entities"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and write the replacement count to ``count_column``, unless None.

    Detects email, IP, MAC and street addresses, phone, card, IBAN and national ID numbers, access keys,
    password and token assignments of any length, and person names. A person name is a sequence of names with
    a known given name or a title; each of its parts is then replaced throughout that document.
    Surrogates preserve separators, case, script, gender, phone country code, card network and street type.
    Card numbers and IBANs get valid check digits.

    ``secret`` defaults to the Spark config ``spark.feedgate.pii.secret``. If neither is set, a checksum of the
    corpus's entities is used: reruns are deterministic, but different corpora get different surrogates.

    Null text and text without entities are unchanged. Text is scanned in full regardless of length. IDs may be
    null or duplicated, empty input gives empty output, and an existing ``count_column`` is overwritten.
    """
    # Materialize and shuffle only the few documents that contain PII. The rest pass through unchanged.
    has_mention = F.col("text").rlike(_ANY_MENTION).eqNullSafe(True)
    pii_docs = materialize(docs.filter(has_mention), "personal-documents")
    mentions = materialize(find_mentions(pii_docs), "mentions")
    entities = materialize(mentions.select("type", "value").distinct(), "entities")
    secret = (
        secret
        or docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
        or _checksum_entities(entities)
    )
    surrogates = assign_surrogates(
        entities, hashlib.sha256(secret.encode()).hexdigest()
    )

    # Rely on adaptive query execution to split partitions skewed by very frequently mentioned entities.
    replacements = mentions.join(surrogates, ["type", "value"]).withColumn(
        "surrogate", _format_surrogate()
    )
    ordered_surrogates = F.sort_array(F.collect_set(F.struct("position", "surrogate")))[
        "surrogate"
    ]
    edits = replacements.groupBy("key", "people").agg(
        ordered_surrogates.alias("surrogates")
    )
    docs_with_edits, edit_column = join_as_struct(
        pii_docs, document_key(), materialize(edits, "surrogate-edits")
    )

    edit = F.col(edit_column)
    rewritten_text = _interleave(
        F.split("text", _mention_pattern(edit["people"])), edit["surrogates"]
    )
    text = F.when(edit.isNull(), F.col("text")).otherwise(rewritten_text)
    clean_docs = docs.filter(~has_mention)
    if count_column:
        docs_with_edits = docs_with_edits.withColumn(
            count_column, F.coalesce(F.array_size(edit["surrogates"]), F.lit(0))
        )
        clean_docs = clean_docs.withColumn(count_column, F.lit(0))
    return clean_docs.union(docs_with_edits.withColumn("text", text).drop(edit_column))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: the document ``key``, the ``position`` among that document's mentions,
    the raw ``mention`` text, the entity ``type``, and the normalized entity ``value``.
    """
    text = F.col("text")

    def expand_person_mentions(matches: Column) -> Column:
        person_matches = F.filter(
            matches, lambda mention: mention.rlike(f"^{_PERSON}$")
        )
        part_pattern = F.lit(f"{_NAME_PART}|{_UPPERCASE_NAME_PART}")
        parts = F.flatten(
            F.transform(
                person_matches,
                lambda person: F.regexp_extract_all(person, part_pattern, 0),
            )
        )
        name_regex = F.array_join(F.array_except(parts, F.lit(names.TITLES)), "|")

        def extract_all_mentions(name_regex: Column) -> Column:
            expanded_matches = F.regexp_extract_all(
                text, _mention_pattern(name_regex), 0
            )
            mentions = F.when(F.size(person_matches) == 0, matches).otherwise(
                expanded_matches
            )
            return F.transform(
                mentions,
                lambda mention: F.struct(
                    mention.alias("mention"), name_regex.alias("people")
                ),
            )

        return let(name_regex, extract_all_mentions)

    mention_structs = let(
        F.regexp_extract_all(text, F.lit(_ANY_MENTION), 0), expand_person_mentions
    )
    exploded = docs.select(
        document_key().alias("key"),
        F.posexplode(mention_structs).alias("position", "found"),
    )
    mention = F.col("found.mention")
    pii_type = F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in PATTERNS.items()
        ),
        F.when(
            _normalize_name_case(mention).isin(_GIVEN_NAMES), "given_name"
        ).otherwise("family_name"),
    )
    typed_mentions = exploded.select(
        "key", "position", "found.people", mention, pii_type.alias("type")
    )
    pii_type, mention = F.col("type"), F.col("mention")
    normalized_value = (
        F.when(
            pii_type == "phone",
            F.regexp_replace(
                F.regexp_replace(mention, r"^(?:\+1|1[ .-])", ""), r"[^\d+]", ""
            ),
        )
        .when(pii_type.isin(*NUMERIC_TYPES), F.regexp_replace(mention, r"\D", ""))
        .when(pii_type == "iban", F.replace(mention, F.lit(" ")))
        .when(pii_type.isin("email", "ipv6"), F.lower(mention))
        .when(pii_type == "mac", F.translate(F.lower(mention), "-", ":"))
        .when(pii_type == "secret", F.regexp_replace(mention, f"^{_SECRET_PREFIX}", ""))
        .when(pii_type.isin(*NAME_TYPES), _normalize_name_case(mention))
        .otherwise(mention)
    )
    return typed_mentions.withColumn("value", normalized_value)


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Return ``type``, ``value`` and a ``surrogate`` that does not collide with any other value or surrogate.

    There are too few given names for this, so they use a keyed cyclic permutation within each script and gender.
    """
    is_given_name = F.col("type") == "given_name"
    name_mapping = _build_given_name_mapping(secret_key)
    mapped_name = F.map_from_arrays(
        F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
    )[F.col("value")]
    assigned = [entities.filter(is_given_name).withColumn("surrogate", mapped_name)]
    pending = entities.filter(~is_given_name)
    for attempt in count():
        reserved = reduce(
            DataFrame.union,
            [batch.select("type", "surrogate") for batch in assigned],
            entities,
        )
        candidates = pending.withColumn(
            "surrogate", _candidate_surrogate(secret_key, attempt)
        )
        available = candidates.join(
            reserved.toDF("type", "surrogate"), ["type", "surrogate"], "left_anti"
        )
        deduplicated = available.groupBy("type", "surrogate").agg(
            F.min("value").alias("value")
        )
        assigned.append(
            materialize(deduplicated.select("type", "value", "surrogate"), "surrogates")
        )
        pending = materialize(
            pending.join(assigned[-1], ["type", "value"], "left_anti"),
            "colliding-entities",
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _normalize_name_case(mention: Column) -> Column:
    return F.when(mention == F.upper(mention), F.initcap(mention)).otherwise(mention)


def _mention_pattern(name_regex: Column) -> Column:
    """Build a regex that matches any entity, or any of the document's person name parts in ``name_regex``."""
    name_branch = F.when(
        name_regex != "", F.concat(F.lit("|(?:"), name_regex, F.lit(r")(?!-\p{Lu})"))
    ).otherwise("")
    return F.concat(F.lit(f"{_START}(?:{_ENTITY}"), name_branch, F.lit(f"){_END}"))


def _candidate_surrogate(secret_key: str, attempt: int) -> Column:
    pii_type, value = F.col("type"), F.col("value")
    gendered_endings = "|".join(names.GENDERED_ENDINGS)
    prefix = F.coalesce(
        F.when(
            pii_type == "phone",
            F.regexp_extract(
                value, r"^\+(?:7|2[07]|3[0-469]|4[013-9]|[5689][1-6]|\d{3})", 0
            ),
        ),
        F.when(pii_type == "card", F.left(value, F.lit(1))),
        F.when(pii_type == "iban", F.left(value, F.lit(2))),
        F.when(pii_type.isin("access_key", "ipv6"), F.left(value, F.lit(4))),
        F.lit(""),
    )
    suffix = F.coalesce(
        F.when(pii_type == "email", F.regexp_extract(value, r"\.\p{L}+$", 0)),
        F.when(
            pii_type == "family_name",
            F.regexp_extract(value, rf"(?<=\p{{L}}{{2}})(?:{gendered_endings})$", 0),
        ),
        F.lit(""),
    )
    body = F.substr(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    pad_char = F.when(
        pii_type.isin("ip", "iban", *HEX_ADDRESS_TYPES, *NUMERIC_TYPES), "0"
    ).otherwise("x")
    is_hex = pii_type.isin(*HEX_ADDRESS_TYPES) | body.rlike(rf"^{_HEX}{{12,}}$")
    padded_body = F.concat(
        body, F.repeat(pad_char, max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS))
    )

    def generate_candidate(digest: Column) -> Column:
        def apply_type_format(scrambled: Column) -> Column:
            street_type = F.regexp_extract(value, _STREET_TYPE, 0)
            street = F.overlay(
                scrambled, street_type, F.regexp_instr(value, F.lit(_STREET_TYPE))
            )
            return (
                F.when(
                    pii_type == "ip",
                    (
                        _surrogate_ip_address(value, digest)
                        if attempt < 2 * MAX_FORMAT_PRESERVING_ATTEMPTS
                        else scrambled
                    ),
                )
                .when(pii_type == "card", _with_luhn_digit(scrambled))
                .when(pii_type == "iban", _with_iban_digits(scrambled))
                .when(pii_type == "street", street)
                .otherwise(scrambled)
            )

        return let(
            F.concat(prefix, _scramble(padded_body, digest, is_hex), suffix),
            apply_type_format,
        )

    return let(
        F.sha2(
            F.concat_ws(
                "\x1f", F.lit(secret_key), pii_type, F.lit(str(attempt)), value
            ),
            256,
        ),
        generate_candidate,
    )


def _scramble(value: Column, digest: Column, is_hex: Column) -> Column:
    """Replace each letter or digit with one from the same character class (e.g. Han, hex), chosen by keyed hash."""
    alphabets = [
        names.DIGITS,
        *names.LETTER_CLASSES,
        *(letters.upper() for letters in names.LETTER_CLASSES),
    ]

    def replace_chars(is_hex: Column) -> Column:
        def replace_char(char: Column, i: Column) -> Column:
            def pick_char(alphabet: str) -> Column:
                return F.substr(
                    F.lit(alphabet),
                    F.pmod(F.xxhash64(digest, i), len(alphabet)).cast("int") + 1,
                    F.lit(1),
                )

            hex_lower = names.HEX_LETTERS
            hex_upper = names.HEX_LETTERS.upper()
            replacement = F.when(
                is_hex & F.contains(F.lit(hex_lower), char), pick_char(hex_lower)
            )
            replacement = replacement.when(
                is_hex & F.contains(F.lit(hex_upper), char), pick_char(hex_upper)
            )
            for alphabet in alphabets:
                replacement = replacement.when(
                    F.contains(F.lit(alphabet), char), pick_char(alphabet)
                )
            for script, letters in names.OTHER_SCRIPTS.items():
                replacement = replacement.when(
                    char.rlike(rf"\p{{Is{script}}}"), pick_char(letters)
                )
            is_letter = char.rlike(r"[\p{L}\p{M}]")
            return replacement.when(
                is_letter, _pick_from_unicode_block(char, F.xxhash64(digest, i))
            ).otherwise(char)

        return F.array_join(
            F.transform(F.regexp_extract_all(value, F.lit("(?s)."), 0), replace_char),
            "",
        )

    return let(is_hex, replace_chars)


def _pick_from_unicode_block(letter: Column, hash_value: Column) -> Column:
    """Pick another letter of the same category from its aligned range of 16 code points, all in one Unicode block."""
    range_start = F.ascii(letter).bitwiseAND(-16)
    code_points = F.sequence(range_start, range_start + 15)
    chars = F.transform(
        code_points,
        lambda code_point: F.decode(
            F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"
        ),
    )
    same_category_pattern = (
        r"^(?:\p{Lu}{2}|\p{Ll}{2}|\p{M}{2}|[\p{Lo}\p{Lm}\p{Lt}]{2})\z"
    )
    candidates = F.filter(
        chars,
        lambda char: (char != letter)
        & F.concat(letter, char).rlike(same_category_pattern),
    )

    def pick_char(options: Column) -> Column:
        return F.get(
            options,
            F.pmod(hash_value, F.greatest(F.size(options), F.lit(1))).cast("int"),
        )

    return F.coalesce(let(candidates, pick_char), F.lit("x"))


def _surrogate_ip_address(value: Column, digest: Column) -> Column:
    """Replace each octet with a hash-derived octet that has the same number of digits."""

    def replace_octet(octet: Column, i: Column) -> Column:
        range_start = F.lit([0, 1, 10, 100])[F.length(octet)]
        range_size = F.lit([0, 9, 90, 124])[F.length(octet)]
        return (range_start + F.pmod(F.xxhash64(digest, i), range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with a valid Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    digits = F.regexp_extract_all(F.reverse(payload), F.lit(r"\d"), 0).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit)
    )
    return F.concat(
        payload,
        F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), 10).cast(
            "string"
        ),
    )


def _with_iban_digits(iban: Column) -> Column:
    """Recompute the IBAN check digits that follow the country code (ISO 7064, modulo 97)."""
    country_code = F.left(iban, F.lit(2))
    bban = F.substr(iban, F.lit(5))
    chars = F.regexp_extract_all(
        F.concat(bban, country_code, F.lit("00")), F.lit("."), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.concat(country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's separators, case or assignment prefix."""
    pii_type = F.col("type")
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    prefix = F.when(
        pii_type == "phone", F.regexp_extract(mention, r"^(?:\+1|1[ .-])", 0)
    ).otherwise("")
    separators = F.split(F.substr(mention, F.length(prefix) + 1), r"[A-Z\d]")
    formatted_number = F.concat(
        prefix,
        _interleave(separators, F.regexp_extract_all(surrogate, F.lit(r"[A-Z\d]"), 0)),
    )
    delimited = F.when(
        (pii_type == "mac") & mention.contains("-"), F.translate(surrogate, ":", "-")
    ).otherwise(surrogate)
    return (
        F.when(pii_type.isin("iban", *NUMERIC_TYPES), formatted_number)
        .when(
            pii_type == "secret",
            F.concat(F.regexp_extract(mention, f"^{_SECRET_PREFIX}", 0), surrogate),
        )
        .when(
            pii_type.isin("email", *HEX_ADDRESS_TYPES, *NAME_TYPES)
            & (mention == F.upper(mention)),
            F.upper(delimited),
        )
        .otherwise(delimited)
    )


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


def _build_given_name_mapping(secret_key: str) -> dict[str, str]:
    mapping = {}
    for group in names.GIVEN_NAMES.values():
        shuffled = sorted(
            group,
            key=lambda name: hashlib.sha256(f"{secret_key}{name}".encode()).digest(),
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return mapping


def _checksum_entities(entities: DataFrame) -> str:
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "type", "value")) for seed in range(2)
    ]
    return str(tuple(entities.agg(*checksums).first()))
