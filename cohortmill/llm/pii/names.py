"""Reference data for detecting personal names and preserving their script and gender."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. A name is only replaced by another from the same group.
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Chloé Claudia Elizabeth Emily Emma Fatima Giulia Hannah Isabel Jennifer "
        "Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sarah "
        "Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François Giovanni Hans Jacques James Javier John "
        "José Joseph Jürgen Klaus Luis Manuel Matthew Michael Nicolas Paul Peter Philippe Rahul Richard Robert "
        "Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Борис Дмитрий Иван Игорь Михаил Николай Олег Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία Χριστίνα".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics in English, French, German and Spanish. They are left unchanged, which preserves gender.
ABBREVIATED_TITLES = (
    "Dr",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Prof",
    "Sr",
    "Sra",
    "Srta",
)
TITLES = ("Frau", "Herr", "Herrn", "Madame", "Miss", "Monsieur", "Señor", "Señora")

# Gendered surname suffixes in Russian, Greek, Polish, Czech and Icelandic. These are also left unchanged.
GENDERED_ENDINGS = (
    *("ов", "ова", "ев", "ева", "ин", "ина", "ский", "ская"),
    *("ος", "ου", "ης", "η"),
    *("ski", "ska", "ová", "sson", "sdóttir"),
)
