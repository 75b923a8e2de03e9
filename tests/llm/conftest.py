import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def sentence(i: int, words: int = 30) -> str:
    """Made-up words that differ from text to text."""
    return " ".join(f"{'bcdfg'[(i * 7 + k) % 5]}{'aeiou'[(i + k * k) % 5]}{'lmnrst'[(i * k) % 6]}{i % 97}x{k}"
                    for k in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank and long texts, repeated rows and
    columns whose names operators use themselves."""
    rows = [(i, sentence(i), "en", f"s{i % 3}", 9, "a", "b") for i in range(40)]
    rows += [(100, None, None, None, None, None, None), (101, "", "en", "s0", 0, "", ""),
             (102, " \n\t ", "en", None, 3, "", ""), (None, sentence(500), "en", "s1", 1, "", ""),
             (None, None, None, None, None, None, None), (103, "word " * 60_000, "en", "s1", 1, "", ""),
             (104, "é漢字🙂 naïve", "fr", "s2", 1, "", ""), (105, "x" * 300_000, "en", "s2", 1, "", "")]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
