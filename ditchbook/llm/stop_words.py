"""Lowercase stop words for English, German, French and Spanish."""

_BY_LANGUAGE = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
