"""A synthetic CSV batch small enough to verify its reports by hand."""

from tests.support.row_by_row import Database

HEADER = "state,abbreviation,year,gender,education,code,births,age,weight"
LINES = [
    "Texas,TX,2016,F,Bachelor's degree,6,120000,26.5,3250.5",
    'Texas,TX,2016,M,"Master\'s degree (MA, MS)",7,80001,30.4,3349.4',
    'Ohio,OH,2016,F,"Master\'s degree (MA, MS)",7,200000,24.5,3100.0',
    "Alabama,AL,2016,M,Bachelor's degree,6,150000,31.0,3400.0",
    "Alabama,AL,2016,F,Unknown,-9,60000,28.0,3001.0",
    "Ohio,OH,2017,M,Bachelor's degree,6,10,29.9,3200.0",
    "Texas,TX,2019,F,Unknown,-9,250000,27.4,2999.5",
]
NUMBERED = [(1, line_no, line) for line_no, line in enumerate([HEADER, *LINES], 1)]
TABLES = Database.holding({}).load_lines(NUMBERED).tables()


def csv_text(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))
