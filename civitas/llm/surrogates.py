"""Personal data replaced by keyed surrogates of the same kind and format, in SQL expressions alone.

A surrogate is a permutation of the original: letters and digits move within their own alphabet, by amounts that
a secret key and the rest of the value determine over four rounds. Separators, country codes, top-level domains,
titles and the validity of check digits stay. The same value gets the same surrogate in every text, and two
values never share one, because each round can be undone. No table of values is kept and nothing is shuffled.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents

#: What counts as personal data, in Java's regular expressions; the first kind that fits wins.
KINDS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,126}\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "card": r"(?<![\d+.-])(?:[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "phone": r"(?<![\p{L}\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])",
    "key": r"(?<![\p{L}\d])AKIA[0-9A-Z]{16}(?![\p{L}\d])",
    # Other fields than password= need a digit in the value, as their names also stand in plain sentences.
    "password": r"(?<!\p{L})(?:(?i:password|passwd|pwd)=|(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"',;]{0,200}\d))[^\s\"',;]+",
    "man": r"(?<!\p{L})(?:Mr|Herr|Señor|Monsieur|Господин)\.?\s\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}",
    "woman": r"(?<!\p{L})(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа)\.?\s\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}",
}
#: All of it starts a word, or with a plus sign or bracket: one quick test spares most characters the others.
ANY_KIND = r"(?:\b|(?=[+(]))(?:" + "|".join(KINDS.values()) + ")"

#: Characters are exchanged within these groups only: digits, vowels, consonants, by case and script.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]
#: First names that are exchanged among each other, by gender and script.
FIRST_NAMES = {
    "man": ["James John Robert Michael David Thomas Peter Paul Daniel Martin Pierre Carlos Hans", "Иван Пётр Николай Сергей Алексей Дмитрий Андрей"],
    "woman": ["Mary Anna Linda Laura Julia Maria Sarah Emma Claire Sophie Carmen Ingrid Helen", "Анна Мария Ольга Елена Наталья Ирина Татьяна"],
}
POOLS = [names.split() for own in FIRST_NAMES.values() for names in own]


def array_sql(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once, as ``name``, for ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def mixed(values: str, sizes: str, key: str) -> str:
    """SQL of a keyed permutation of an int array; each value stays below its size, and size 1 keeps it.

    In each round every other value is moved by a hash of those between, which stay: so it can be undone.
    """
    others = "array_join(transform(filter(acc, (y, j) -> j % 2 <> r % 2), y -> string(y)), ',')"
    amount = f"bigint(conv(substr(sha2(concat_ws('|', {key}, r, i, {others}), 256), 1, 12), 16, 10))"
    moved = f"if(i % 2 = r % 2 and {sizes}[i] > 1, int(pmod(x + {amount}, {sizes}[i])), x)"
    return f"aggregate(sequence(1, 4), {values}, (acc, r) -> transform(acc, (x, i) -> {moved}))"


def respelled(text: str, key: str, first: str = "0", last: str = "0") -> str:
    """SQL of ``text`` with its letters and digits permuted within their alphabets.

    ``first`` and ``last``: how many letters and digits at either end stay. Other characters keep their places and
    have no influence, so a number's surrogate is the same with and without separators.
    """
    alphabets = f"transform(chars, c -> coalesce(get(filter({array_sql(ALPHABETS)}, a -> instr(a, c) > 0), 0), c))"
    sizes = f"transform(groups, (g, n) -> if(n < {first} or n >= size(groups) - {last}, 1, length(g)))"
    values = "zip_with(groups, chars, (g, c) -> instr(g, c) - 1)"
    spelled = "zip_with(groups, moved, (g, v) -> substr(g, v + 1, 1))"
    joined = f"array_join(zip_with(split({text}, '[\\\\p{{L}}\\\\p{{N}}]', -1), {spelled}, (s, c) -> concat(s, coalesce(c, ''))), '')"
    body = let("sizes", sizes, let("moved", mixed(values, "sizes", key), joined))
    return let("chars", f"regexp_extract_all({text}, '[\\\\p{{L}}\\\\p{{N}}]', 0)", let("groups", alphabets, body))


def check_digit(number: str) -> str:
    """SQL of the Luhn check digit that belongs behind the digits of ``number`` but its last."""
    digits = f"slice(transform(regexp_extract_all({number}, '[0-9]', 0), d -> int(d)), 1, greatest(length(regexp_replace({number}, '[^0-9]', '')) - 1, 0))"
    total = "aggregate(transform(ds, (d, n) -> if((size(ds) - n) % 2 = 1, if(d > 4, 2 * d - 9, 2 * d), d)), 0, (a, b) -> a + b)"
    return let("ds", digits, f"pmod(10 - {total}, 10)")


def surrogate() -> str:
    """SQL of the surrogate for the struct ``f``: value and kind."""
    salt = "concat(_key, if(f.kind in ('man', 'woman'), 'name', f.kind))"
    octets = "transform(split(f.value, '[.]'), o -> int(o))"
    address = f"array_join(transform({mixed(octets, 'array(1, 256, 256, 256)', salt)}, o -> string(o)), '.')"
    # What stands before the value proper: a title or the name of a field.
    head = r"regexp_extract(f.value, if(f.kind = 'password', '^[^=:]+[=:]\\s*[\"\']?', if(f.kind in ('man', 'woman'), '^[^\\s]+\\s', '^')), 0)"
    first = """case f.kind when 'phone' then length(regexp_extract(f.value, '^[+]([0-9]{1,3})[ .(-]', 1)) + 1
        when 'card' then 1 when 'account' then 2 when 'key' then 4 else 0 end"""
    last = "case f.kind when 'email' then length(regexp_extract(f.value, '[^.]+$', 0)) when 'card' then 1 else 0 end"
    pools = "array(" + ", ".join(array_sql(pool) for pool in POOLS) + ")"
    known = f"filter({pools}, names -> array_contains(names, word))"
    turn = f"bigint(conv(substr(sha2({salt}, 256), 1, 12), 16, 10))"
    # A known first name moves on in its own list; any other word is respelled, and again if that gives a known name.
    again = f"aggregate(sequence(1, 4), struct(word, false as done), (a, _) -> if(a.done, a, {let('new', respelled('a.word', salt, 'first', 'last'), f'struct(new as word, not array_contains(flatten({pools}), new) as done)')})).word"
    one = let("own", f"get({known}, 0)", f"if(own is null, {again}, own[int(pmod(array_position(own, word) + pmod({turn}, size(own) - 1), size(own)))])")
    # Names are respelled word by word, so that a part of a name stands for the same person; the rest is one word.
    words = "if(f.kind in ('man', 'woman'), split(body, '(?<=[ -])|(?=[ -])'), array(if(f.kind = 'email', lower(body), body)))"
    spelled = f"array_join(transform({words}, word -> {one}), '')"
    # A card's last digit keeps its distance from the right check digit, so valid numbers stay valid and distinct.
    checked = f"concat(substr(new, 1, length(new) - 1), pmod(int(right(new, 1)) - {check_digit('f.value')} + {check_digit('new')}, 10))"
    changed = let("new", spelled, f"if(f.kind = 'card', {checked}, concat(head, new))")
    body = let("body", "substr(f.value, length(head) + 1)", let("first", first, let("last", last, changed)))
    return f"if(f.kind = 'ip', {address}, {let('head', head, body)})"


def kind_of(found: Column) -> Column:
    """The kind of a piece of personal data."""
    kinds = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        kinds = F.when(found.rlike(f"^(?:{pattern})$"), kind).otherwise(kinds)
    return kinds


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", kinds: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by surrogates; ``kinds`` names a column for their kinds.

    ``key`` decides the surrogates: keep it secret, and keep it the same for tables that belong together. Texts
    without personal data, and null texts, stay as they are, and so do all other columns; repeated rows are replaced
    alike. Columns named ``_found``, ``_key`` or like ``kinds`` are replaced.
    """
    hashed = F.sha2(F.lit(key), 256)
    found = F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0))
    marked = docs.withColumn("_found", F.transform(found, lambda m: F.struct(m.alias("value"), kind_of(m).alias("kind"))))
    marked = marked.withColumn("_key", hashed)
    replaced = F.expr(f"transform(_found, f -> {surrogate()})")
    gaps = F.split(text, F.lit(ANY_KIND), -1)
    whole = F.array_join(F.zip_with(gaps, replaced, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    marked = marked.withColumn(text, F.when(F.size("_found") > 0, whole).otherwise(F.col(text)))
    if kinds:
        marked = marked.withColumn(kinds, F.coalesce(F.col("_found.kind"), F.array().cast("array<string>")))
    return marked.drop("_found", "_key")


def fresh_key() -> str:
    """A random key. Who doesn't keep it can't undo the surrogates."""
    return secrets.token_hex(32)


def replace_document_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced (by default with a fresh key), and the kinds of data found, in text order."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, key or fresh_key(), kinds="kinds").select("doc_id", "text", "kinds", F.size("kinds").alias("n_replaced"))
