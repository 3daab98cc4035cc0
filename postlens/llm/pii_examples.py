"""A small labelled table of lines with personal data.

All names, numbers, addresses and keys are made up for training. A piece of
personal data stands as [kind:value]; everything else is ordinary text.
"""

EXAMPLES = [
    "The committee met on Tuesday and agreed on the plan.",
    "Nothing in this chapter depends on the order of the names.",
    "In 1987 about 1200 people lived in the valley, 300 of them farmers.",
    "Prices rose by 4.5 percent between 2010 and 2019.",
    "la casa de los abuelos estaba cerca del río.",
    "Der Zug nach Köln fährt um 7:45 von Gleis 12.",
    "Chapter 3, section 12: see pages 114-118 for details.",
    "THE SHOP IS CLOSED!! COME BACK LATER!!",
    "one | two | three | four | five | six",
    "It is (as noted above) a matter of taste.",
    "The answer is 42, or so they say.",
    "Write to [email:anna.keller@mail.example.org] for a copy.",
    "Contact: [email:j_doe99@example.com], any time.",
    "her address [email:k.lee.14@post.example.net] is no longer used",
    "Mail [email:info@example.com] or visit the office.",
    "You can reach me at [phone:+1 (555) 010-0142] after six.",
    "Call [phone:+44 20 5550 0123] for tickets.",
    "phone [phone:(555) 010-0199] and ask for the desk",
    "Tel: [phone:(020) 5550-0188], fax the same.",
    "Her number is [phone:555-010-0177] but nobody answers.",
    "ring [phone:+49 30 5550 0110] or write",
    "The server at [ip:192.0.2.17] did not answer.",
    "requests from [ip:203.0.113.250] were refused, then allowed",
    "host [ip:198.51.100.4] is down again",
    "He paid with [card:4000123412341234] in the shop.",
    "card [card:4000 1234 1234 1234] expired in May",
    "the number [card:5500005555555559] was on the receipt",
    "and then [card:4000-1234-1234-1234] was charged twice",
    'token = [secret:"9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f00"] was in the log',
    'the setting token = [secret:"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"] must go',
    "api_key: [secret:k3J9x2Lm8Qp4Rt7Vw1Yz5Bc6] should stay private",
    "password = [secret:'t7Gh2Kp9Zx4Qw8Er1Ty5Ui3O'] and nothing else",
    "export KEY=[secret:a81b7c22e9d04f5f8e6b1c3d7f90ab12] before the run",
    "Use [secret:d41f8cd98f00b204e9800998ecf8427e] as the session key.",
    'TOKEN = [secret:"B1946AC92492D2347C6235B4D2611184AA00FF31"]!! AGAIN!!',
]
