"""Mapping rules for infobox keys. Keys are matched exactly, including case and whitespace."""

# A record describes a film if it has a director and an IMDb link, and is not a series.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Matches the IMDb ID in a link.
IMDB_ID_PATTERN = r"tt\d{7}"

# Keys that hold the film's title in another language or script, and the column they are collected into.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALT_TITLES = "alt_titles"

# Synonyms for each field, in descending priority. The canonical field name has the lowest priority.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Columns of the clean table, mapped to their source fields.
TEXT_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}

# All extracted fields. The page's year is only used for content-based record matching.
FIELDS = {**TEXT_FIELDS, **PARSED_FIELDS, **LIST_FIELDS, "year": "year"}
