"""Handwritten test sentences with PII annotated as ``[kind|value]``. All values are fake."""

import re

ANNOTATED_SENTENCES = """
If the door is locked, call [phone|020 7946 0958] and wait outside.
Please call [phone|2125550147] before noon tomorrow.
Tel.: [phone|030 / 555 01 234], Mon-Fri
Our fax number is [phone|0161 496 0000].
You can reach her mobile on [phone|07700 900123] after six.
Phone - [phone|(02) 5550 1234]
Téléphone : [phone|01.99.00.12.34] (appel gratuit)
For bookings dial [phone|1 800 555 0199] and press two.
WhatsApp me at [phone|+61 491 570 156] whenever you land.
His cell is [phone|415 555 0132], but he rarely answers.
Contact: [phone|+44 (0)113 496 0123]
The clinic ([phone|617-555-0188]) closes at five.
Telefon [phone|0171-3920045] oder per Post.
I phoned [phone|0808 157 0192] twice and nobody picked up.
Text STOP to [phone|646.555.0111] to opt out.
Her Visa [card|4111 1111 1111 1112] expired last May.
Card no. [card|5500-0000-0000-0005], exp 04/29
Charge it to my Amex [card|3782 822463 10006] please.
credit card: [card|4012888888881882]
The debit card [card|6011 0009 9013 9425] was declined.
Mastercard number [card|5105105105105101] belongs to the firm.
Kreditkarte [card|4000 0566 5566 5557] wurde gesperrt.
Write to [email|j.o-neil+news@mail.example.org] for a copy.
From: Ana Ruiz <[email|ANA_RUIZ@EXAMPLE.COM]>
Questions? [email|help2024@support.example.net].
mailto:[email|root@example.io]
The attacker logged in from [ip|203.0.113.77] at night.
host=[ip|192.0.2.1]:8080
Gateway ([ip|198.51.100.254]) is unreachable.
ping [ip|10.0.0.7] failed
The job started at 1700000000000 ms and never ended.
Sales rose in 1999 2000 2001 2002 and fell afterwards.
ISBN 978-3-16-148410-0 is out of print.
See ISBN 0-306-40615-2, second edition.
Order 4820193375 has been shipped.
The population reached 8,045,311,447 in 2023.
Invoice no. 2024-0001-7734 is overdue.
Tracking number 9400 1000 0000 0000 0000 00 shows no movement.
Pi is about 3.14159265358979 in double precision.
The file has 1073741824000 bytes.
Meet me on 2024-01-31 at 10:30:00 sharp.
Winning numbers: 04 11 23 35 42 49
Serial 1234567890123456 is printed on the back.
Upgrade to version 10.0.19045 first.
The scores were 101 98 115 120 over four games.
Unix time 1609459200 is the start of a year.
EAN 4006381333931 scans as a pencil.
It costs $1,250,000.00 before tax.
Coordinates 48.858370, 2.294481 mark the tower.
commit 3f2a9c1d07e4 fixed it
""".strip().splitlines()


def labelled(sentence: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Parse an annotated sentence into its plain text and ``(kind, start, end)`` spans."""
    text, *parts = re.split(r"\[(\w+)\|([^]]*)]", sentence)
    spans = []
    for kind, value, trailing_text in zip(
        parts[::3], parts[1::3], parts[2::3], strict=True
    ):
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans
