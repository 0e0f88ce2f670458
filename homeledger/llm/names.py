"""Common personal names in three scripts, used to detect names and generate synthetic ones."""

import unicodedata
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"


class Script(NamedTuple):
    """A script's letters, common given names, and suffixes for synthetic names.

    ``feminine`` lists the suffixes of feminine family names, if the script has any.
    """

    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    endings: dict[str, str]
    feminine: tuple[str, ...] = ()


SCRIPTS = {
    "LATIN": Script(
        "bcdfghklmnprstv",
        "aeiou",
        {
            FEMALE: """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth
                Emily Emma Fatima Greta Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen
                Katharina Laura Linda Lucía Margaret Maria Marie Mary María Monika Nathalie Olivia
                Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
            MALE: """Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward
                François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Klaus
                Luis Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Peter Philippe Pierre
                Richard Robert Stefan Thomas William Wolfgang""".split(),
        },
        {FEMALE: "ina", MALE: "us", GIVEN: "ey", FAMILY: "er"},
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
            MALE: "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
        },
        {FEMALE: "ина", MALE: "ий", GIVEN: "я", FAMILY: "ов"},
        ("ова", "ева", "ёва", "ина", "ая"),
    ),
    "GREEK": Script(
        "βγδθκλμνπρτ",
        "αεηιο",
        {
            FEMALE: "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
            MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
        },
        {FEMALE: "ία", MALE: "ος", GIVEN: "ι", FAMILY: "άκης"},
        ("άκη", "ου", "η"),
    ),
}

# Honorifics that precede a name, mapped to the kind of given name they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), GIVEN),
}

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

GIVEN_NAME_TO_KIND = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in script.given_names.items()
    for name in names
}


def get_script_name(character: str) -> str:
    """Return the first word of a character's Unicode name, which for a letter is its script."""
    return unicodedata.name(character, "").partition(" ")[0]
