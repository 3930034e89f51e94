"""Word lists for detecting person and street names, and character sets for generating surrogates."""

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Amelia Angela Anna Anne Barbara Camille Carmen Caroline Catherine Charlotte Chloe Christine "
        "Claire Claudia Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Isabella Jane Jennifer Jessica "
        "Julia Karen Katrin Laura Linda Lisa Lucia Margaret Maria Marie Mary Melissa Michelle Monika Nancy Nicole "
        "Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophia Sophie Stephanie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Diego Edward "
        "Eric François George Hans Henry Jacob Jacques James Jason Javier John Jonathan José Joseph Joshua Juan "
        "Jürgen Kenneth Kevin Klaus Liam Lucas Luis Matthew Michael Miguel Mohammed Nicholas Noah Oliver Paul Peter "
        "Pierre Richard Robert Ryan Samuel Stefan Stephen Steven Thomas Timothy William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

# Surname particles, preserved in surrogates.
PARTICLES = "al bin da de del den der di du la le ten ter van von zu".split()

# Words that can precede a comma and a given name but are not surnames, as in "Thanks, Anna".
GREETINGS = "Best Bye Cheers Goodbye Hello Hey Hi No Oh Okay Please Regards Sincerely Sorry Thanks Well Yes".split()

# Gendered surname suffixes, preserved in surrogates.
GENDERED_ENDINGS = "ская ский ова ева ина ов ев ин ska ski ová ova ος ης ας ου".split()

# Street types by language, preserved in surrogates.
STREET_WORDS = {
    "en": "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split(),
    "de": "allee gasse platz straße strasse weg".split(),
    "fr": "allée avenue boulevard chemin impasse rue".split(),
    "es": "Avenida Calle Paseo Plaza".split(),
}

# Each character is replaced with another from the same character class.
DIGITS = "0123456789"
HEX_LETTERS = "abcdef"
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Replacement characters for scripts not covered by LETTER_CLASSES.
OTHER_SCRIPTS = {
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
    "Hangul": "김이박최정강조윤장임한오서신권황",
    "Arabic": "ابتجحدرزسشصطعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगचजटडतदनपबमयरलवसह",
}
