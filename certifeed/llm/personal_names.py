"""Reference data for detecting personal names: common given names and honorifics, by gender."""

FEMALE, MALE = "female", "male"

# Common given names in Latin, Cyrillic and Greek script that are not also everyday words.
GIVEN_NAMES = {
    FEMALE: """
        Aisha Alice Amanda Amina Ananya Angela Anna Ayşe Barbara Camille Carmen Catherine Chloé Claudia Deborah
        Elena Elizabeth Emily Emma Fatima Francesca Françoise Gabriela Hannah Helen Isabelle Jennifer Jessica
        Julia Karen Katarzyna Katharina Lakshmi Laura Leila Linda Lisa Lucía Margaret Maria Marie Mary Melissa
        Michelle Monika Nancy Nathalie Ngozi Nicole Olga Olivia Patricia Priya Rachel Rebecca Sabine Sandra
        Sarah Sofia Sophie Stephanie Susan Ursula Yoko
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
    """.split(),
    MALE: """
        Ahmed Alejandro Alexander Andrew Anthony Antonio Arjun Benjamin Brian Carlos Charles Chinedu Christopher
        Daniel David Diego Edward Eric François George Giovanni Guillaume Hassan Hiroshi Ibrahim Jacques James
        Jason Javier John Jonathan Joseph José Juan Jürgen Kenneth Kevin Klaus Kwame Luis Matthew Mehmet Michael
        Miguel Mohamed Mohammed Muhammad Nicolas Omar Paul Peter Philippe Pierre Piotr Rahul Rajesh Richard
        Robert Stefan Stephen Steven Thomas Timothy William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος
    """.split(),
}

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Signora Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Mr Monsieur Herr Señor Sr Signor Господин господин Κύριος κύριος".split(),
    None: "Dr Prof".split(),
}

# Regex patterns for phrases that precede a person's name.
NAME_CUES = (
    "(?:my|his|her) name is",
    "full name:",
    "je m['’]appelle",
    "mein name ist",
    "me llamo",
    "меня зовут",
)

# Honorifics in caseless scripts. Arabic ones precede the name; Chinese and Japanese ones follow it.
ARABIC_TITLES = ("السيد", "السيدة")
CHINESE_TITLES = ("先生", "女士", "小姐")
JAPANESE_TITLES = ("さん", "様")

# Regex pattern for the gendered suffixes of Slavic and Greek family names.
FAMILY_ENDINGS = "(?:ов|ев|ин)а?|ский|ская|sk[ia]|ος|ης|ου"

# Suffixes that mark a synthetic given name as female or male, keyed by script.
GIVEN_ENDINGS = {
    "LATIN": {FEMALE: "a", MALE: "o"},
    "CYRILLIC": {FEMALE: "а", MALE: "н"},
    "GREEK": {FEMALE: "α", MALE: "ος"},
}
