"""Common stop words, used to distinguish prose from lists and noise."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to a in is that it for was on with as be by are this at from or an have not but",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec ce il",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como",
}
STOP_WORDS = tuple(
    dict.fromkeys(
        word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
    )
)
