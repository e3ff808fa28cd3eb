"""Candidate PII span extraction and the labeling functions that vote on each span.

A labeler returns 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy; the accuracy of each
is estimated from how often they agree.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
# A capitalised word, including two-part forms such as McDonald, O'Brien or Jean-Luc.
_CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_WORD = regex.compile(r"\w+")
_NON_DIGITS = regex.compile(r"[^0-9]+")
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4

# Titles, stopwords that may be capitalised next to a name without being part of it, and family
# name particles.
_TITLES = (
    "mr mrs ms miss dr prof professor sir dear herr frau monsieur madame señor señora"
)
_NAME_STOPWORDS = (
    "a an the this that our my his her their and but or if when then after before in on at by for"
    " from to with hi hello thanks regards please ask call contact meet today yesterday"
)
_NAME_PARTICLES = "van|von|der|den|de|del|da|di|du|la|le|bin|al"

_EXCLUDED_WORDS = "|".join(f"{_TITLES} {_NAME_STOPWORDS}".title().split())
_NAME_WORD = rf"(?!(?:{_EXCLUDED_WORDS})\b){_CAPITALISED_WORD}(?!\w)"
_NAME_PATTERN = regex.compile(
    rf" (?:\p{{Lu}}\.|{_NAME_PARTICLES}) |\b(?:Ma?c|O['’])\p{{Lu}}"
    r"|\w\w(?:s[eo]n|sk[aiy]|[eo]va?|enko|escu|ez|i[cć]|mann|berg|stein|poulos|oğlu)$"
)
_ADDRESS_PATTERN = regex.compile(r"(?i)\D+ [0-9]|.*, [0-9]{4,5} ")


def _to_word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


def _extract_digits(text: str) -> str:
    return _NON_DIGITS.sub("", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_matcher(pattern: str) -> Callable[[str], bool]:
    compiled = regex.compile(pattern)
    return lambda text: compiled.match(text) is not None


class SpanFinder(NamedTuple):
    """Rule for extracting candidate spans of one kind.

    For a ``certain`` kind, valid matches are always reported and invalid ones are discarded. Texts
    that contain none of the ``triggers`` are skipped. ``cues`` are context words that typically
    precede a span of this kind.
    """

    kind: str
    pattern: "regex.Pattern"
    triggers: tuple[str, ...]
    cues: frozenset[str]
    is_valid: Callable[[str], bool] | None
    certain: bool


def _make_finder(
    kind, pattern, cues, is_valid=None, triggers=tuple("0123456789"), certain=False
):
    return SpanFinder(
        kind, regex.compile(pattern), triggers, _to_word_set(cues), is_valid, certain
    )


# The lookbehinds and possessive quantifiers in the first four patterns do not affect what matches.
# They keep the search linear on long runs of letters or digits.
FINDERS = (
    _make_finder(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "email mail contact write courriel correo",
        is_valid=bool,
        triggers=("@",),
        certain=True,
    ),
    _make_finder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip client login",
        _is_ip,
        certain=True,
    ),
    _make_finder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card visa mastercard amex karte carte tarjeta",
        _is_card,
        certain=True,
    ),
    _make_finder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "phone tel call mobile fax telefon téléphone teléfono",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        triggers=("+",),
        certain=True,
    ),
    _make_finder(
        "spelled_email",
        r"(?i)(?<![\w.-])[\w.-]++(?: ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
        r"| at [\w-]++(?: dot [\w-]++)++)",
        "email mail contact write reach",
        _make_matcher(r"(?i).*\b(com|org|net|edu|gov|info|[a-z]{2})$"),
        triggers=("at]", "at)", "AT]", "AT)", " dot ", " DOT "),
    ),
    _make_finder(
        "local_phone",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        "phone tel call mobile fax telefon téléphone teléfono",
        _make_matcher(r"\(?[2-9][0-9]{2}\W+[2-9]"),
    ),
    _make_finder(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn social security taxpayer",
        _make_matcher(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    _make_finder(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "iban account transfer konto compte cuenta",
        _is_iban,
    ),
    _make_finder(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "born birth birthday dob geboren né née nacido nacida",
    ),
    _make_finder(
        "address",
        rf"(?<![\w.-])(?:[0-9]{{1,5}}[A-Za-z]?(?:(?: {_CAPITALISED_WORD}){{2,4}}"
        rf"|,? (?:rue|avenue|boulevard)(?: (?:des?|du|la)){{0,2}}(?: {_CAPITALISED_WORD}){{1,3}})"
        rf"|(?:\p{{Lu}}\p{{Ll}}++(?<=straße|strasse|gasse|weg|platz|allee)"
        rf"|(?:Calle|Avenida|Plaza)(?: (?:del?|la)){{0,2}}(?: {_CAPITALISED_WORD}){{1,3}},?)"
        rf" [0-9]{{1,4}}[a-z]?)(?:, [0-9]{{4,5}} {_CAPITALISED_WORD})?\b",
        "address lives live resides home ship deliver send moved adresse wohnt habite dirección vive",
    ),
    _make_finder(
        "name",
        rf"(?=\p{{Lu}})(?<![\w-]){_NAME_WORD}"
        rf"(?:(?: \p{{Lu}}\.| (?:{_NAME_PARTICLES})\b){{0,2}} {_NAME_WORD})++",
        f"{_TITLES} name named signed",
        triggers=(" ",),
    ),
)


class Gazetteer(NamedTuple):
    """Lower-case word lists. The defaults are minimal; pass larger lists for a real corpus."""

    given_names: frozenset[str] = _to_word_set(
        "ahmed alice ana andreas anna antonio barbara camille carlos carmen daniel david elizabeth"
        " emily emma fatima hans isabel jacques james jane javier jean jennifer john josé juan"
        " julia klaus laura linda luis manuel maria maría marie mary michael mohammed nathalie olivia"
        " patricia paul peter pierre priya richard robert sarah sophie stefan susan thomas william"
    )
    family_names: frozenset[str] = _to_word_set(
        "anderson becker bernard brown chen davis dubois durand fernández fischer garcia garcía"
        " gonzález jackson johnson jones khan kim lee lefebvre lopez lópez martin martínez meyer"
        " miller moreau müller nguyen patel pérez rodríguez sánchez schmidt schneider singh smith"
        " taylor thompson wagner wang weber williams wilson"
    )
    street_words: frozenset[str] = _to_word_set(
        "allee ave avenida avenue blvd boulevard calle court drive lane place plaza rd road rue"
        " square st straße street way weg"
    )
    # Words indicating that a name or number refers to a product or organisation.
    impersonal_words: frozenset[str] = _to_word_set(
        "build company corp foundation gmbh inc institute invoice isbn license ltd model order part"
        " public release serial sku university version"
    )
    # One- or two-word phrases that precede a person's name, and words (mostly verbs) that follow it.
    introductions: frozenset[str] = frozenset(
        "according to,ask,attn,author,call me,colleague,contact,friend,hello,hi,i am,i m,"
        "ich bin,m appelle,manager,me llamo,meet,met,name is,name ist,patient,regards,sincerely,"
        "spoke to,spoke with,thank,thanks,thanks to,told,written by".split(",")
    )
    deeds: frozenset[str] = _to_word_set(
        "aged agreed answered asked called died dijo explained lives replied said sagte says told"
        " who works writes wrote"
    )


class Candidate(NamedTuple):
    finder: SpanFinder
    start: int
    end: int
    text: str
    words: list[str]  # lower-cased, as are ``before`` and ``after``
    before: list[str]
    after: list[str]
    by_contact: (
        bool  # whether a ``certain`` span starts within a few characters after this one
    )


def candidates(text: str) -> Iterator[Candidate]:
    """Yield spans in ``FINDERS`` order, then by start.

    Matches of a non-``certain`` kind are skipped if they overlap a ``certain`` span.
    """
    certain_mask = bytearray(len(text))
    has_trigger: dict[tuple[str, ...], bool] = {}
    for finder in FINDERS:
        if finder.triggers not in has_trigger:
            has_trigger[finder.triggers] = any(
                trigger in text for trigger in finder.triggers
            )
        for match in (
            finder.pattern.finditer(text) if has_trigger[finder.triggers] else ()
        ):
            start = match.start()
            end = match.end(match.lastgroup or 0)
            span_text = text[start:end]
            if finder.certain and finder.is_valid(span_text):
                certain_mask[start:end] = b"\1" * len(span_text)
            elif finder.certain or any(certain_mask[start:end]):
                continue
            before = _WORD.findall(
                text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
            )
            after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
            context = before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
            words = _WORD.findall(span_text.lower())
            precedes_contact = any(certain_mask[end : end + 4])
            yield Candidate(
                finder, start, end, span_text, words, *context, precedes_contact
            )


def well_formed(span: Candidate, known: Gazetteer) -> int:
    """Regex labeler: vote on whether the span passes its kind's format or checksum validation."""
    if span.finder.is_valid is None:
        return 0
    return 1 if span.finder.is_valid(span.text) else -1


def repetitive(span: Candidate, known: Gazetteer) -> int:
    """Regex labeler: vote against placeholders made of a single repeated word or character."""
    distinct_chars = set("".join(span.words))
    return -int(
        len(distinct_chars) == 1 or len(span.words) > 1 and len(set(span.words)) == 1
    )


def given_name(span: Candidate, known: Gazetteer) -> int:
    """Gazetteer labeler: vote for a leading given name, as in names and many email addresses."""
    return int(not known.given_names.isdisjoint(span.words[:1]))


def family_name(span: Candidate, known: Gazetteer) -> int:
    """Gazetteer labeler: vote for spans whose second or third word is a family name."""
    return int(not known.family_names.isdisjoint(span.words[1:3]))


def street_word(span: Candidate, known: Gazetteer) -> int:
    """Gazetteer labeler: vote for addresses, and against names, that contain a street type."""
    has_street_word = not known.street_words.isdisjoint(span.words)
    return {"address": 1, "name": -1}.get(span.finder.kind, 0) * has_street_word


def typical_form(span: Candidate, known: Gazetteer) -> int:
    """Regex labeler: vote for a name's initial, particle or affix, or a number after a street.

    Votes against long runs of capitalised words, which are likely headings.
    """
    if span.finder.kind == "name":
        return (
            -1
            if len(span.words) > 5
            else int(_NAME_PATTERN.search(span.text) is not None)
        )
    return int(
        span.finder.kind == "address" and _ADDRESS_PATTERN.match(span.text) is not None
    )


def announced(span: Candidate, known: Gazetteer) -> int:
    """Context labeler: vote for spans preceded by a cue word (immediately, in the case of names).

    Votes against dates without a cue, because most dates are not PII.
    """
    if span.finder.kind == "name":
        preceding_ngrams = {*span.before[-1:], " ".join(span.before[-2:])}
        return int(
            bool(
                preceding_ngrams & span.finder.cues
                or preceding_ngrams & known.introductions
            )
        )
    if span.finder.cues.isdisjoint(span.before):
        return -int(span.finder.kind == "birth_date")
    return 1


def acting(span: Candidate, known: Gazetteer) -> int:
    """Context labeler: vote for names followed by a human action verb or by contact details."""
    has_person_context = span.by_contact or not known.deeds.isdisjoint(span.after[:1])
    return int(span.finder.kind == "name" and has_person_context)


def counted(span: Candidate, known: Gazetteer) -> int:
    """Context labeler: vote against names that follow an article or a small number.

    These usually refer to objects or streets rather than people.
    """
    prev_word = "".join(span.before[-1:])
    follows_determiner = (
        prev_word in ("a", "an", "the")
        or prev_word[:1].isdigit()
        and len(prev_word) < 4
    )
    return -int(span.finder.kind == "name" and follows_determiner)


def impersonal(span: Candidate, known: Gazetteer) -> int:
    """Context labeler: vote against spans whose words or context suggest a product or organisation."""
    name_words = span.words if span.finder.kind == "name" else []
    return -int(
        not known.impersonal_words.isdisjoint(
            [*span.before[-2:], *name_words, *span.after[:1]]
        )
    )


LABELERS = (
    *(well_formed, repetitive, typical_form),
    *(given_name, family_name, street_word),
    *(announced, acting, counted, impersonal),
)
