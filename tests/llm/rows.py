"""Made-up documents for the tests, odd ones included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words long, kept string, slot int"

PROSE = " ".join(f"the {w} of a {w}ing" for w in ("river", "stone", "garden", "winter", "letter", "market", "harbour", "window", "forest", "engine", "silver", "mirror"))


def odd_documents(spark, extra=()):
    """NULLs in every column, empty, blank and very long texts, repeated rows and ids."""
    texts = [
        (1, PROSE), (1, PROSE), (2, PROSE + " end"), (3, None), (4, ""), (5, " \n\t "), (None, "no id here"), (None, None),
        (6, "x" * 20_000), (7, "long words " * 30_000), (1, "same id, other text"), (8, "  two  spaces\n\n and é ü 漢字 😀 end "),
        *extra,
    ]
    # The last three columns share names with what the operators add.
    rows = [(i, t, "en" if n % 2 else None, "a" if n % 3 else None, None, 1, "?", 0) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
