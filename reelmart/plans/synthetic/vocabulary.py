"""Sample values for synthetic data generation. All people and places are fictional."""

FIRST_NAMES = (
    "Anvel",
    "Brisa",
    "Corven",
    "Dalith",
    "Elsmer",
    "Fenna",
    "Garrow",
    "Halvi",
    "Ismene",
    "Jorrel",
    "Kessa",
    "Lorvin",
    "Mirel",
    "Norra",
)
LAST_NAMES = (
    "Ambrisk",
    "Belvane",
    "Caldune",
    "Dorvath",
    "Eskwell",
    "Farrovin",
    "Grisdale",
    "Holvane",
    "Imbrey",
    "Jarnoth",
    "Kelmire",
    "Lunsworn",
)
GENDERS = ("M", "F", "Other")
HOME_TOWNS = ("Ashvenna", "Brockmere", "Cindral", "Dunvarro", "Elmquay", "Fallowick")
HOME_COUNTRY = "Veldoria"

# City and state.
CINEMA_PLACES = (
    ("Ashvenna", "Veldoria"),
    ("Brockmere", "Veldoria"),
    ("Cindral", "Veldoria"),
    ("Gullhaven", "Marovia"),
    ("Harrowgild", "Marovia"),
    ("Isenfall", "Ostrevia"),
    ("Juniper Sound", "Ostrevia"),
    ("Kestrelby", "Pellandia"),
    ("Larkspire", "Quenmark"),
)

# Name, birth date and gender.
DIRECTORS = (
    ("Odrin Vashmere", "1946-03-09", "M"),
    ("Perella Tolvane", "1961-11-21", "F"),
    ("Quillon Marsk", "1968-05-02", "M"),
    ("Rhosyn Eldquist", "1977-09-14", "F"),
    ("Soren Ulvarro", "1985-01-27", "M"),
)
GENRES = (
    "Caper",
    "Chronicle",
    "Fable",
    "Farce",
    "Ghost Story",
    "Saga",
    "Star Voyage",
    "Whodunit",
)
LANGUAGES = ("Marovian", "Ostrevian", "Pellandic", "Quenish", "Veldorian")
FILM_COUNTRIES = (
    "Marovia",
    "Ostrevia",
    "Pellandia",
    "Quenmark",
    "Rusvenia",
    "Tessary",
    "Veldoria",
)

PAY_METHODS = ("Cash", "Debit card", "Credit card", "Gift card", "Mobile wallet")
SYSTEMS = ("Desktop", "Phone", "Tablet")
BROWSERS = ("Glimmerway", "Netherlark", "Pagewren", "Tidewalk")

# The description of the default row for sales without a promotion, then each promotion's
# description and advertised discount percentage.
NO_PROMOTION = "No Promotion"
OFFERS = (("Discount", 10.0), ("Student", 15.0), ("Weekend Deal", 12.5))
