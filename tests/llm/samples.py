"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame

from tests.samples import make_df

# Column names the operators use internally, which may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "key id token digest copies group family spans spans_key stays stays_key redrawn chunks entities "
    "label fold size part shard row piece salt _salt contaminated features measures"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE two",
    "1 2 3 4 5 6",
    "\x00 nul\x00 \x1c\x85\xa0\u2028 odd spaces",
    "\U0001f327\U0001f327 猫が好き İI ß ǅ e\u0301 J\u030c ΟΔΟΣ",
    "<|endoftext|> it's 'quoted' <|ENDOFTEXT|>",
    "x" * 5000,
]


class TextGenerator:
    """Generate random text from the given syllables, with a few frequent words and many rare ones."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne su ta ri po ve da nu shi gor"
    ):
        self.chance = random.Random(seed)
        parts = syllables.split()
        words = (
            "".join(self.chance.choices(parts, k=self.chance.randint(1, 4)))
            for _ in range(6000)
        )
        self.vocabulary = sorted(set(words), key=lambda word: (len(word), word))

    def words(self, count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.chance.random()) - 1]
            for _ in range(count)
        ]

    def text(self, word_count: int) -> str:
        return " ".join(self.words(word_count))

    def lines(self, count: int) -> list[str]:
        return [self.text(8) for _ in range(count)]

    def edited(self, text: str, edit_count: int) -> str:
        """Return the text with ``edit_count`` words replaced at random."""
        words = text.split(" ")
        for index in self.chance.sample(range(len(words)), edit_count):
            words[index] = self.chance.choice(self.vocabulary)
        return " ".join(words)


def documents(rows: list[tuple]) -> DataFrame:
    return make_df(rows, "doc_id long, text string")


def make_numbered_docs(*texts: str | None) -> DataFrame:
    return documents(list(enumerate(texts)))


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long document, null and extreme IDs, and duplicates."""
    generator = TextGenerator(0)
    duplicate_row = (-5, "\n".join(generator.lines(6)))
    null_id_rows = [
        (None, None),
        (None, generator.text(30)),
        (None, generator.text(30)),
    ]
    long_row = (2**63 - 1, "\n".join(generator.lines(30_000)))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, None),
        (101, ""),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        long_row,
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]]
    )


def assert_columns_untouched(result: DataFrame) -> None:
    names = [*CONFLICTING_COLUMN_NAMES, "a.b"]
    assert result.select(*[f"`{name}`" for name in names]).distinct().collect() == [
        tuple(names)
    ]
