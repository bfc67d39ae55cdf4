"""Shared inputs and helpers for the corpus tests. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "nul\x00byte \x1c\x85\xa0 \u2003spaces",
    "Größe naïve İstanbul ÉCOLE école 日本語のテキスト 🙂🙂 \U0010fffd \ufffd",
    "<s>x</s> <|endoftext|> <0x41> <unk> ▁a▁ b",
    "it's they're I'LL   12345 67.8   \n\n\n  end  ",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences that mix synthetic words with stopwords."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo zü bre chi dan fel gor".split()
    stopwords = "the of and to in a is that".split()

    def generate_word() -> str:
        word = (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
