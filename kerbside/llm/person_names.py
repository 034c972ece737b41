"""Reference data for personal names: given names by gender, titles, and gendered family name suffixes."""

import unicodedata

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names in the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    FEMALE: """
        alice amelia ana anna barbara camille carmen charlotte chloé claire elena elizabeth emily emma fatima greta
        hannah heike isabel isabelle jane jennifer jessica julia karen katharina laura linda lisa lucía margaret maria
        maría marie mary monika nathalie olivia patricia petra priya sabine sarah sofía sophie susan ursula
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия
        αικατερίνη βασιλική δήμητρα ειρήνη ελένη μαρία σοφία
    """.split(),
    MALE: """
        ahmed alejandro andreas andrew antoine antonio bob carlos charles daniel david diego françois george hans
        jacques james javier john josé joseph juan jürgen klaus louis luis manuel matthew michael miguel nicolas oliver
        pablo paul pedro peter pierre raj richard robert stefan thomas william wolfgang
        александр алексей андрей владимир дмитрий иван максим михаил николай павел сергей юрий
        αθανάσιος βασίλειος γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος
    """.split(),
}

# Honorifics that precede a name, in English, French, German, Spanish and Russian.
TITLES = {
    FEMALE: "Mrs Ms Miss Madame Mme Frau Señora Sra госпожа".split(),
    MALE: "Mr Sir Monsieur Herr Señor Sr господин".split(),
    UNKNOWN: "Dr Prof".split(),
}

# Suffixes of Russian, Polish and Greek family names that indicate gender.
GENDERED_ENDINGS = tuple(
    "ова ева ина ская ов ев ин ский ova eva ov ev ska ski ου ος ης".split()
)

GENDER_OF_NAME = {
    name: gender for gender, names in GIVEN_NAMES.items() for name in names
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}


def script_of(word: str) -> str:
    """Return the Unicode script of a word's first letter, such as LATIN."""
    return unicodedata.name(word[0], "UNNAMED").split()[0]
