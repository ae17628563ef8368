"""Street address keywords. They don't identify a person, so surrogates preserve them."""

# Street types: after the name in English, before it in French and Spanish, and as a suffix in German.
ENGLISH = (
    "Street",
    "Avenue",
    "Road",
    "Boulevard",
    "Lane",
    "Terrace",
    "St",
    "Ave",
    "Rd",
    "Blvd",
)
FRENCH = ("rue", "avenue", "boulevard", "allée", "chemin", "impasse", "quai")
SPANISH = ("Calle", "Avenida", "Paseo", "Plaza")
GERMAN = ("straße", "strasse", "gasse", "allee")

# Prepositions and articles between the street type and the street name.
PARTICLES = ("de", "du", "des", "del", "la", "las", "los")
