"""Helpers for building small test corpora. All text is synthetic: random syllables mixed with common words."""

import random

from orderlake.sources.literals import create_local_dataframe

SYLLABLES = {
    "en": "th er an re on ing ed ou st ly ble sh wh".split(),
    "de": "sch ei un ge be ung keit lich ä ö pf tz ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ть".split(),
}
COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und das ist nicht ein zu".split(),
    "ru": "и в не на что он как это".split(),
}

# Synthetic edge cases: null, empty and blank text, wide and combining characters, control codes, a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "a  b\n\n c\r\n\td ",
    "It's 12,345.6, isn't it?I'll go.",
    "naïve café é è ß \xa0 x\u2003 y \u3000\nz e\u0301 \u0301",
    "日本語のテキスト 🙂👩‍👩‍👧 ΟΔΟΣ. İstanbul",
    "nul\x00 and \x1c \x85 controls\x0b\x0c",
    "before <|endoftext|> after",
    "a" * 3000,
]


def generate_text(seed, n_words, lang="en"):
    rng, words = random.Random(f"{lang}{seed}"), []
    for i in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else synthetic_word
        words.append(
            word.capitalize()
            if i % 12 == 0
            else word + {5: ",", 11: "."}.get(i % 12, "")
        )
    return " ".join(words)


def replace_words(text, interval, seed=0):
    """Return the text with one out of every ``interval`` words replaced."""
    words = text.split()
    return " ".join(
        f"new{seed}x{i}" if (i + seed) % interval == 0 else word
        for i, word in enumerate(words)
    )


def create_documents_df(spark, texts, doc_ids=None, langs=None):
    rows = zip(
        doc_ids or range(len(texts)), texts, langs or ["en"] * len(texts), strict=True
    )
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(3)


def collect_records(df, *sort_columns):
    return df.orderBy(*sort_columns or ["doc_id"]).toArrow().to_pylist()
