"""Small synthetic corpora for tests."""

import random

from flatdock.operators.columns import with_columns
from flatdock.sources.local import create_local_df

DOCUMENT_COLUMNS = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_facts _FACTS_ _measures _keys _run _cut _copy _doc_rank _text_hash doc_rank text_hash node "
    "root bucket content host line words i p at start run tie keys draw source_key all_lines a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "  It's   two  spaces,\n\n\tisn't it?  I'LL go  ",
    "a<|endoftext|>b  <|endoftext|> \n<|startoftext|><|endoftext|",
    "ΟΔΟΣ İstanbul Straße é ́x ǅ",
    "no  break  wide　 \u0085 next \nline\x1f \x00 nul",
    "日本語のテキスト 😀😀 ١٢٣ 12345 ² \U00011de0 ՘x",
    "aaaaaaaaaaaaaaaaaaaaa ======================= .......... 0000000",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(_generate_word(rng.randrange(vocabulary)) for _ in range(n_words))


def replace_words(text, *positions, mark="edit"):
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "site")[:3] for row in rows]
    return create_local_df(spark, rows_with_source, DOCUMENT_COLUMNS).repartition(3)


def with_conflicting_columns(docs_df):
    return with_columns(docs_df, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "'mine'"))


def conflicting_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def _generate_word(seed):
    rng = random.Random(seed)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
