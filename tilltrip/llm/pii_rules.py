"""Candidate PII patterns and the labeling functions that vote on each match.

Labeling functions read the columns ``kind``, ``span`` (the matched text), ``before`` (the preceding
context) and ``is_valid`` (the validation result, or null if no validation applies).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")
CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class CandidatePattern:
    """A regex that extracts candidate spans from texts matching the ``hint`` prefilter.

    Valid matches of a base pattern are always treated as PII, regardless of the votes.
    """

    kind: str
    pattern: str
    hint: str
    is_base: bool = False


# Titles and salutations that precede a person's name in English, German, French and Spanish.
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        is_base=True,
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", is_base=True),
    CandidatePattern("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "[0-9]", is_base=True),
    CandidatePattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", is_base=True),
    CandidatePattern(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at",
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w.-]|\d )(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?!\w|[ .-]\d)",
        "[0-9]",
    ),
    CandidatePattern(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", "[0-9]"
    ),
    CandidatePattern("national_id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", "[0-9]"),
    CandidatePattern(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        "[0-9]",
    ),
    CandidatePattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}|Hello|Contact|Ask|Call|The) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        r" \p{Lu}",
    ),
)

# Common given and family names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mark Mary
    Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
_FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy López Martin
    Martínez Meyer Miller Moore Moreau Müller Nguyen Pérez Petit Rodríguez Sánchez Schmidt Schneider
    Schulz Smith Taylor Thompson Wagner Weber White Williams Wilson
"""
# Words indicating that a capitalised phrase names a place or an organisation.
_INSTITUTION_WORDS = """
    Airport Avenue Bank Bridge Church City College Company Foundation Hall Hospital Hotel Inc
    Institute Library Ltd Museum Park Prize River Road Saint San Santa School Square Street
    University
"""
# By kind: personal email providers, card issuer ranges, calling codes, countries, API key prefixes.
_KNOWN_ISSUER_PATTERNS = {
    "email": r"(?i)\b(gmail|yahoo|hotmail|outlook|icloud|proton|gmx|aol|orange)\b",
    "card": r"^(4|5[1-5]|2[2-7]|3[0478]|35|6011|62|65)",
    "phone": r"^\+(1|33|34|39|41|43|44|49|52|55|61|81|86|91)",
    "iban": r"^(AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT|SE)",
    "secret": r"^(AKIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abp]-)",
}
# By kind: role-based email addresses, private and loopback IP addresses, and toll-free numbers.
_NON_PERSONAL_PATTERNS = {
    "email": r"(?i)^(info|admin|support|sales|contact|no-?reply|webmaster)\b",
    "ip": r"^(0|10|127|192\.168|255)\.",
    "phone": r"^(\+1[ .-]?)?\(?8(00|66|77|88)\b",
}
# By kind: common formats.
_COMMON_FORMAT_PATTERNS = {
    "email": r"[.\]) ][A-Za-z]{2,12}$",
    "ip": r"^\d{2,3}(\.\d{1,3}){3}$",
    "card": r"^(\d{15,16}|\d{4}([ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})$",
    "phone": r"^\+|^\(\d{3}\) ?\d{3}-\d{4}$|^\d{3}-\d{3}-\d{4}$",
}
# By kind: context keywords that typically precede PII.
_CONTEXT_PATTERNS = {
    "email": r"(?iu)\b(e-?mail|mail|contact|write|courriel|correo)\b",
    "ip": r"(?iu)\b(ip|host|client|login|address|adresse)\b",
    "card": r"(?iu)\b(card|visa|mastercard|amex|credit|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?iu)\b(phone|t[eé]l|t[eé]l[eé](phone|fono?)|call|mobile|cell|fax)\b",
    "iban": r"(?iu)\b(iban|account|konto|compte|cuenta)\b",
    "national_id": r"(?iu)\b(ssn|social security|tax id)\b",
    "secret": r"(?iu)(token|secret|password|passwort|key|bearer)\b\W*(is\W*)?$",
    "name": rf"(\b({_TITLES})\.?|(?i:name is|name:|signed|sincerely,|regards,))\s+$",
}
# Context keywords that precede non-personal identifiers, such as version or order numbers.
_NON_PERSONAL_CONTEXT_PATTERN = (
    r"(?iu)\b(version|release|build|section|order|invoice|isbn|serial|tracking|part|commit|sha\d*"
    r"|md5|checksum)\b\W*((no|number|id|is)\W+)*$"
)


def is_valid() -> Column:
    """Return whether a candidate passes the validation for its kind, or null if none applies."""
    span = F.col("span")
    digits = F.regexp_replace("span", "[^0-9]", "")
    octets = F.transform(F.split(span, r"\."), lambda part: part.try_cast("int"))
    return _select_by_kind(
        {
            "ip": F.forall(octets, lambda octet: octet.isNotNull() & (octet <= 255)),
            "card": F.length(digits).between(14, 19) & _passes_luhn(digits),
            "phone": F.when(span.startswith("+"), F.length(digits).between(10, 15)),
            "iban": _passes_mod_97(F.replace(span, F.lit(" "))),
            "national_id": ~span.rlike("^(000|666|9)|-00-|-0000"),
        }
    )


def labeling_functions() -> dict[str, tuple[int, Column]]:
    """Map each labeling function's name to its vote (1 for PII, -1 otherwise) and condition."""
    span = F.col("span")
    is_name = F.col("kind") == "name"
    # Well-formatted but invalid numbers are common. Letting the format and issuer rules vote for
    # them would lower the estimated reliability of the validation checks.
    may_be_valid = F.coalesce("is_valid", F.lit(True))

    def matches_gazetteer(gazetteer: str, prefix: str = "(^| )") -> Column:
        return is_name & span.rlike(f"{prefix}({'|'.join(gazetteer.split())})( |$)")

    return {
        "regex: usual layout": (
            1,
            may_be_valid & _matches("span", _COMMON_FORMAT_PATTERNS),
        ),
        "regex: check passes": (1, F.col("is_valid")),
        "regex: check fails": (-1, ~F.col("is_valid")),
        "regex: placeholder": (
            -1,
            span.rlike(r"^\W*(\w)(?:\W*+\1)++$|^(\p{L}+) \2( |$)"),
        ),
        "gazetteer: given name": (1, matches_gazetteer(_GIVEN_NAMES)),
        "gazetteer: family name": (1, matches_gazetteer(_FAMILY_NAMES, " ")),
        "gazetteer: issuer": (
            1,
            may_be_valid & _matches("span", _KNOWN_ISSUER_PATTERNS),
        ),
        "gazetteer: impersonal": (
            -1,
            _matches("span", _NON_PERSONAL_PATTERNS)
            | matches_gazetteer(_INSTITUTION_WORDS),
        ),
        "context: cue": (1, _matches("before", _CONTEXT_PATTERNS)),
        "context: owner": (
            1,
            ~is_name & F.col("before").rlike(r"(?i)\b(my|your|his|her|their)\b"),
        ),
        "context: object": (-1, F.col("before").rlike(_NON_PERSONAL_CONTEXT_PATTERN)),
    }


def span_features() -> list[Column]:
    """Return the features the span classifier uses in addition to the kind and the votes."""
    return [
        F.col("before").rlike(r"[:=]\W*$"),
        F.col("before").rlike(r"(^|[.!?\n])\s*$"),
        F.col("span").rlike("[ -]"),
        F.length("span") > 24,
    ]


def _select_by_kind(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _matches(column: str, patterns: dict[str, str]) -> Column:
    return _select_by_kind(
        {kind: F.col(column).rlike(pattern) for kind, pattern in patterns.items()}
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )
