"""Line-first quality rules: drop bad lines, then documents that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import SPACES, let, whole, words

SYMBOLS = "#*$%&|<>"
#: Words in a repeated window of this many words count as repeated.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: A line of this many words or more can fail for its wording; shorter ones are
#: headings, names or verse.
MIN_LINE_WORDS = 4
MAX_SYMBOLS_PER_WORD = 0.3
MAX_STUTTER = 0.3
MAX_LOST_PERCENT = 30

MAX_FURNITURE_CHARS = 60
#: Whole lines of web page furniture, in lower case and without end punctuation: English, German, French, Spanish.
BOILERPLATE = tuple(
    """
accept all cookies|all rights reserved|back to top|click here to subscribe|cookie policy|privacy policy|read more
share this article|sign up for our newsletter|skip to content|terms of service|this site uses cookies
alle cookies akzeptieren|alle rechte vorbehalten|nach oben|zurück nach oben|newsletter abonnieren|cookie-richtlinie
datenschutzerklärung|weiterlesen|mehr lesen|artikel teilen|zum inhalt springen|nutzungsbedingungen
allgemeine geschäftsbedingungen|diese website verwendet cookies|diese seite verwendet cookies
accepter tous les cookies|tous droits réservés|retour en haut|haut de page|abonnez-vous à notre newsletter
inscrivez-vous à notre newsletter|politique de cookies|politique de confidentialité|lire la suite
partager cet article|aller au contenu|conditions d'utilisation|mentions légales|ce site utilise des cookies
aceptar todas las cookies|todos los derechos reservados|volver arriba|suscríbete a nuestro boletín
política de cookies|política de privacidad|leer más|compartir este artículo|ir al contenido|saltar al contenido
términos de servicio|términos y condiciones|condiciones de uso|aviso legal|este sitio utiliza cookies
este sitio usa cookies
""".strip().replace("\n", "|").split("|")
)

#: Entries of site menus in the same languages.
MENU_ENTRIES = """
home|about|about us|contact|contact us|products|services|login|log in|logout|sign in|sign up|register|search|menu|news
blog|shop|cart|account|my account|help|support|faq|careers|sitemap|privacy|terms|next|previous
start|team|our team|prices|pricing|gallery|opening hours|events|press|partners|subscribe|newsletter|downloads|imprint
startseite|über uns|kontakt|produkte|leistungen|anmelden|registrieren|suche|menü|aktuelles|warenkorb|konto|mein konto
hilfe|karriere|impressum|datenschutz|agb
accueil|à propos|produits|connexion|inscription|recherche|actualités|boutique|panier|compte|mon compte|aide
inicio|sobre nosotros|contacto|productos|servicios|acceder|iniciar sesión|registrarse|buscar|menú|noticias|tienda|carrito
cuenta|mi cuenta|ayuda|privacidad
""".strip().replace("\n", "|")
#: A line of nothing but menu entries.
MENU_LINE = rf"(?iu)^[^\p{{L}}\p{{N}}]*(?:(?:{MENU_ENTRIES})(?:[^\p{{L}}\p{{N}}.,;:!?]+|$))+$"
#: Up to three words that begin with a capital, without digits or punctuation.
SHORT_ENTRY = r"^[^\p{L}\p{N}]*\p{Lu}[^\p{N}.,;:!?…\"“”»]*$"
MAX_ENTRY_WORDS = 3
#: So many words of menu entries on one line, or short entries on successive lines, are a menu.
MIN_MENU_WORDS = 3
MIN_SHORT_ENTRIES = 5
#: Known entries among them; without these the lines are a list of goods, places or names.
MIN_KNOWN_ENTRIES = 2
#: A table row is content, however many bars part its cells.
TABLE_ROW = r"^\s*\|.*\|\s*$"
#: Marks of code and formulas, which may outnumber letters.
CODE_MARKS = r"()\[\]{}=+\-*/<>^_.,:;'\"\\"

_WORD = r"[\p{L}&][\p{L}\p{M}'’&-]*+"
_ENTRY = rf"{_WORD}(?: +{_WORD}){{0,2}}"
#: Short entries between separators.  Slashes and arrows also stand between two words of a heading, so they need three.
SEPARATED_ENTRIES = (
    rf"^[\s|·•»›]*{_ENTRY}(?:(?:\s*[|·•»›]\s*{_ENTRY})+|(?:\s+[/>→]\s+{_ENTRY}){{2,}})[\s|·•»›/>→]*$"
)


def count_symbols(text: Column) -> Column:
    return F.size(F.split(text, f"[{SYMBOLS}]")) - 1


def repeated_words(word_list: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(window)), F.lit(window))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda e, i: (e["h"] == F.get(ordered, i + 1)["h"]) | ((i > 0) & (e["h"] == F.get(ordered, i - 1)["h"])),
        )
        return F.array_sort(F.transform(twice, lambda e: e["i"]))

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    def count(halves: Column) -> Column:
        full = F.slice(joined(halves, window - half), 1, F.size(halves) - (window - 1))
        ordered = F.array_sort(F.transform(full, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # A repeated window also repeats each of its halves, at every offset.
        return F.when(
            F.size(halves) - F.size(F.array_distinct(halves)) > window - half,
            let(let(ordered, repeated_starts), covered),
        ).otherwise(0)

    halves, half = F.transform(word_list, lambda w: F.xxhash64(w)), 1
    while 2 * half < window:
        step = min(half, window - half)
        halves, half = joined(halves, step), half + step
    return F.when(F.size(word_list) > window, let(halves, count)).otherwise(0)


def menu_marks(lines: Column) -> Column:
    """An ``x`` for every line that only its neighbours show to be part of a menu.

    Those are two successive lines or more of menu entries, and long runs of short
    lines without end punctuation with some known entries among them.  Blank lines do
    not end a run.  A single short line is a heading.
    """

    def mark(line: Column) -> Column:
        n = F.size(line["words"])
        return (
            F.when(n == 0, "b")
            .when(n > MAX_ENTRY_WORDS, "t")
            .when(line["text"].rlike(MENU_LINE), "m")
            .when(line["text"].rlike(SHORT_ENTRY), "s")
            .otherwise("t")
        )

    marks = F.array_join(F.transform(lines, mark), "")
    # A match begins where a run does and goes on letter by letter.
    long, known = rf"(?=b*+[ms](?:b*+[ms]){{{MIN_SHORT_ENTRIES - 1}}})", rf"(?=(?:[sb]*+m){{{MIN_KNOWN_ENTRIES}}})"
    marks = F.regexp_replace(marks, rf"(?:\G(?!^)|(?<![msb]){long}{known})[msb]", "x")
    return F.split(F.regexp_replace(marks, r"(?:\G(?!^)|(?=mb*+m))[mb]", "x"), "")


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, symbol or punctuation noise, shouting, stutter or page furniture.

    ``line`` has the fields text, words and symbols.
    """
    text, n = line["text"], F.size(line["words"])
    stutter = F.size(F.filter(line["words"], lambda w, i: (i > 0) & (w == F.get(line["words"], i - 1))))
    shouting = ~text.rlike(r"\p{Ll}") & text.rlike(r"\p{Lu}")
    furniture = (F.length(text) <= MAX_FURNITURE_CHARS) & F.lower(F.trim(text, F.lit(".! " + SPACES))).isin(
        *BOILERPLATE
    )
    table = text.rlike(TABLE_ROW)
    menu = (text.rlike(SEPARATED_ENTRIES) & ~table) | ((n >= MIN_MENU_WORDS) & text.rlike(MENU_LINE))
    # More punctuation than letters and digits, or nothing else.
    marks = F.length(F.regexp_replace(text, rf"[\p{{L}}\p{{M}}\p{{N}}\s{CODE_MARKS}]+", ""))
    noise = (2 * marks > F.length(F.array_join(line["words"], ""))) | ~text.rlike(r"[\p{L}\p{N}]")
    return (
        furniture
        | menu
        | (
            (n >= MIN_LINE_WORDS)
            & ~table
            & ((line["symbols"] > MAX_SYMBOLS_PER_WORD * n) | shouting | (stutter > MAX_STUTTER * n) | noise)
        )
    )


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts, the cleaned text and the verdict to every document.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the text without failed
    lines), ``lost_percent`` (words on those lines) and ``kept``.  Columns of these
    names in the input are replaced.  A missing text counts as empty; empty texts
    fail.  Repeated rows are judged alike, each on its own.  Everything is computed
    within the row, so neither skew nor the table's size matters.
    """

    def total(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, x: n + F.size(x["words"]))

    parts = F.transform(
        F.split(whole(text), "\n"),
        lambda x: F.struct(x.alias("text"), words(x).alias("words"), count_symbols(x).alias("symbols")),
    )
    # The input's columns wait in one, so that none of their names can clash.
    lines = docs.select(F.struct("*").alias("_row"), parts.alias("_lines"))
    judged = lines.withColumns(
        {
            "_words": F.flatten(F.col("_lines.words")),
            "_good": let(
                menu_marks(F.col("_lines")),
                lambda marks: F.filter(
                    "_lines", lambda x, i: ~(line_fails(x) | ((F.get(marks, i) == "x") & (F.size(x["words"]) > 0)))
                ),
            ),
            "n_symbols": F.aggregate("_lines", F.lit(0), lambda n, x: n + x["symbols"]).cast("long"),
            "n_dup_lines": let(
                F.transform(F.filter("_lines", lambda x: F.size(x["words"]) > 0), lambda x: x["text"]),
                lambda x: F.size(x) - F.size(F.array_distinct(x)),
            ).cast("long"),
        }
    )
    summed = judged.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            "_lost": F.size("_words") - total(F.col("_good")),
            "clean_text": F.array_join(F.col("_good.text"), "\n"),
        }
    ).drop("_lines", "_words", "_good")
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    judged = (
        summed.withColumn("base_failed", failed)
        .withColumn("lost_percent", F.when(n > 0, 100.0 * F.col("_lost") / n).otherwise(100.0))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOST_PERCENT))
        .drop("_lost")
    )
    added = [c for c in judged.columns if c != "_row"]
    return judged.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added)
