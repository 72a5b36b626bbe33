"""Text functions: Serbian Cyrillic to Latin script, and title case.

Both stay inside Spark's code-generated expressions: the three two-letter
digraphs are replaced first, then one ``translate`` maps the one-to-one letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serbian Cyrillic letters that map to one Latin letter, and their Latin forms,
# upper case then lower case, in alphabet order.
CYRILLIC_SINGLE = "АБВГДЂЕЖЗИЈКЛМНОПРСТЋУФХЦЧШабвгдђежзијклмнопрстћуфхцчш"
LATIN_SINGLE = "ABVGDĐEŽZIJKLMNOPRSTĆUFHCČŠabvgdđežzijklmnoprstćufhcčš"

# Serbian Cyrillic letters that map to two Latin letters.
CYRILLIC_DIGRAPHS = (
    ("Љ", "Lj"),
    ("Њ", "Nj"),
    ("Џ", "Dž"),
    ("љ", "lj"),
    ("њ", "nj"),
    ("џ", "dž"),
)


def transliterate(column: Column | str) -> Column:
    """Serbian Cyrillic -> Serbian Latin; other characters and NULL pass through."""
    out = F.col(column) if isinstance(column, str) else column
    for cyrillic, latin in CYRILLIC_DIGRAPHS:
        out = F.replace(out, F.lit(cyrillic), F.lit(latin))
    return F.translate(out, CYRILLIC_SINGLE, LATIN_SINGLE)


def title_case(column: Column | str) -> Column:
    """Upper-case each character after a space or at the start, lower-case the rest.

    Only a space starts a word, so ``KRALjEVO-ISTOK`` gives ``Kraljevo-istok``;
    blanks are kept as they are.
    """
    return F.initcap(F.col(column) if isinstance(column, str) else column)
