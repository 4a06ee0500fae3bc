"""Made-up texts for the tests."""

import random

VOCABULARY = [a + b for a in "ba ce di fo gu la me ni po ru sta vel".split() for b in "n r s t l m".split()]
SCHEMA = "doc_id long, text string, lang string, node long, start int, word string, key long"


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


def odd_texts() -> list[str | None]:
    """Null, blank, short, long, repeated and non-ASCII texts."""
    base = prose(1, 120)
    return [None, "", " \n\t ", "one", base, base, base.replace(base.split()[60], "swapped", 1), prose(2, 40) + "\n" + base[:400] + "\r\nend.", "ä ö 🙂 " * 60,
            "a" * 3000, prose(3, 9000), "x\x00y #$% " * 30]
