"""Word lists for the gazetteer and context labelers, which match them case-insensitively."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel matthew andrew
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma olivia jane
    jean pierre michel philippe alain nicolas jacques louis marie nathalie isabelle sylvie camille
    peter wolfgang klaus jürgen andreas stefan hans lukas ursula monika petra sabine anna julia
    antonio josé manuel francisco juan carlos javier miguel maría carmen laura isabel lucía marta
""".split()
SURNAMES = """
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson clark
    martin bernard dubois durand leroy moreau lefebvre laurent roux fournier dupont
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann koch
    garcía garcia rodríguez rodriguez gonzález fernández lópez lopez martínez sánchez pérez
""".split()

# Words indicating that a capitalised word pair is an organisation or a place.
NON_PERSON_WORDS = """
    inc ltd gmbh company corporation foundation university college school hospital institute museum
    street avenue road park county city lake river license
""".split()

STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Way".split()
)
STREET_NAMES = (
    "main high church park oak maple elm pine cedar mill station market hill".split()
)

MAIL_DOMAINS = "com org net edu gov info io eu uk fr de es it nl ch ca au".split()
ROLE_MAILBOXES = (
    "noreply no-reply info support sales admin webmaster postmaster abuse".split()
)

# Prefixes of the major card networks and of well-known access token formats.
CARD_PREFIXES = "4 51 52 53 54 55 34 37 35 36 38 6011 62 65".split()
TOKEN_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ".split()
)
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 91".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE".split()

# Context keywords that indicate a kind of PII or, for `NEGATIVE_CUES`, a likely false positive.
MAIL_CUES = "email e-mail mail contact write courriel correo".split()
IP_CUES = "ip ipv4 ipv6 client visitor login logged".split()
CARD_CUES = "card visa mastercard amex credit carte kreditkarte tarjeta".split()
PHONE_CUES = (
    "phone tel call mobile cell fax téléphone telefon handy teléfono móvil".split()
)
SECRET_CUES = (
    "token key apikey secret password passwd bearer credential authorization".split()
)
BANK_CUES = "iban account transfer compte virement konto cuenta".split()
SSN_CUES = "ssn security taxpayer".split()
BIRTH_CUES = "born birth birthday dob naissance geboren geburtsdatum nacimiento".split()
NAME_CUES = "mr mrs ms dr dear name patient signed monsieur madame herr frau señor señora".split()
ADDRESS_CUES = "address live lives resides ship deliver home".split()
NEGATIVE_CUES = (
    "version isbn order invoice serial commit checksum sha md5 tracking sample".split()
)
