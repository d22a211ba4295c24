"""Small input tables covering edge cases. All names, tax IDs, sites and corrupt files are synthetic test data."""

import io
import itertools
import random
import warnings
import zipfile
from datetime import date, datetime

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

EARLY = datetime(2024, 6, 1, 12)
LATE = datetime(2025, 6, 1, 23, 59, 59)


def make_registry_row(
    reg_id, tax_id, legal_name, modality="Cooperativa", state_code="SP"
) -> tuple:
    return (
        reg_id,
        tax_id,
        legal_name,
        "Marca",
        modality,
        "Rua A",
        "1",
        'Bloco "B"; fundos',
        None,
        "",
        state_code,
    )


def make_zip_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_filing_csv(
    *records: str, header: str = "REG_ANS;DESCRICAO;VL_SALDO_FINAL", ending: str = "\n"
) -> bytes:
    return "".join(record + ending for record in (header, *records)).encode()


def anchors(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">{href}</a>\n' for href in hrefs)


REGISTRY = [
    make_registry_row("001", "11111111000111", "Alfa Saúde"),
    make_registry_row("1", "11.111.111/0001-11", "ALFA SAUDE  ", state_code="sp"),
    make_registry_row(
        f"{NO_BREAK_SPACE}002\t",
        "22222222000122",
        "Alfa Sau\N{COMBINING ACUTE ACCENT}de",
    ),
    make_registry_row(
        "003", "333", 'Gama "Med", Sul\\Leste;\r\n(em liquidação)', state_code="RJ"
    ),
    make_registry_row("004", "44444444000144", "Delta Plan", state_code="MG"),
    make_registry_row("004", "44444444000144", "Delta Plan", state_code="MG"),
    make_registry_row("004 ", "55555555000155", "Delta Plano", "Odontologia", "MG"),
    make_registry_row("005", "55555555000155", "Delta Plan", None, "MG"),
    make_registry_row("006", None, " \t", state_code="BA"),
    make_registry_row("007", "00000000000000", None, state_code=None),
    make_registry_row("008", "00000000000000", "NA", state_code=" "),
    make_registry_row("009", "", "", "", ""),
    make_registry_row("", "99999999000199", "#Sem Chave \N{HOSPITAL}"),
    make_registry_row(None, "22222222000122", "Sem Registro"),
    make_registry_row(None, None, None, None, None),
    make_registry_row("010", "10101010000110", "Nunca Declara 100%_"),
    make_registry_row("011", "11011011000111", "Uma Linha", state_code="AC"),
    make_registry_row("012", "12012012000112", "Sempre Igual", state_code="AC"),
    make_registry_row("013", "13013013000113", "Enorme", state_code="AM"),
]

_KEYS = [
    "001",
    " 001",
    f"{EM_SPACE}001",
    "1",
    "002",
    "003",
    "004",
    "005",
    "006",
    "007",
    "008",
    "009",
    "",
    None,
    "77",
]
_AMOUNTS = [
    *(
        "100.00",
        "100.00",
        "250.5",
        "3",
        ".5",
        "5.",
        "1e3",
        "+7.125",
        " 42.00\t",
        "0.005",
        "19.99",
        "80",
        "61.10",
    ),
    *(
        "0",
        "-0.00",
        "0.004",
        "-12.345",
        "-900",
        "12,50",
        "-1.234,56",
        "1,234.56",
        "1e17",
        "NaN",
        "inf",
        "",
        " ",
        None,
    ),
]
_PERIODS = [
    *(
        (2024, "4T2024"),
        (2025, "1T2025"),
        (2025, "2T2025"),
        (2025, "3T2025"),
        (2025, "4T2025"),
    )
    * 2,
    *(
        (2025, "1T2025_v2"),
        (2026, "4T2025"),
        (999, "1T999"),
        (None, "1T2024"),
        (2024, None),
        (None, None),
        (2024, ""),
    ),
]
_random_choice = random.Random(7).choice

LEDGER_LINES = [
    *(
        (_random_choice(_KEYS), _random_choice(_AMOUNTS), *_random_choice(_PERIODS))
        for _ in range(900)
    ),
    ("001", "987654.32", 2025, "2T2025"),
    ("011", "10.00", 2025, "4T2025"),
    *(
        (key, "-1", 2025, "1T2025")
        for key in ("11", "0011", "011.0", "01", "0", "11.5")
    ),
    *(("3.0", None, None, label) for label in ("2T2023", "4T2023", "1T2024", "2T2025")),
    *(("012", "0.10", 2025, "4T2025") for _ in range(30)),
    (" 012", "0.10", 2024, "4T2024"),
    ("013", "9999999999999999.99", 2025, "3T2025"),
    ("013", "8999999999999999.99", 2025, "4T2025"),
]

_PATHS = [
    "a/2025/extraido/1T2025.csv",
    "a/2025/extraido/1T2025.csv",
    "a/2025/extraido/1T2025.csv",
    "a/2024/extraido/2023/4T2023.csv",
    "b/avulsos/extraido/2T2025.txt",
    "b/2025/extraido/T.csv.csv/2t2025.csv",
    "2025",
]
_DESCRIPTIONS = [
    *(
        "Despesas com pessoal",
        "  DESPESAS com pessoal ",
        "EVENTOS/Sinistros",
        "Préevento",
        "Gastos com imóveis",
    ),
    *(
        "Receitas",
        'Ver nota "5";\ncontinua',
        "Déspesa",
        "",
        None,
        "x" * 3000 + " sinistro",
    ),
]
_ACCOUNT_CODES = ["4", "41", "411", "41101", "42", "3", "31", "", None]


def _make_delivery_lines(delivery_id: int, path: str) -> list[tuple]:
    """Generate the filing lines for one delivery. Delivery 4 has receipt timestamps in two calendar years."""
    timestamps = (
        [EARLY, LATE]
        if delivery_id == 4
        else [EARLY] if delivery_id in (1, 5) else [LATE]
    )
    return [
        (
            delivery_id,
            line_no,
            path,
            _random_choice(timestamps),
            _random_choice(_KEYS[:8] + [None]),
            _random_choice(_ACCOUNT_CODES),
            _random_choice(_DESCRIPTIONS),
        )
        + (_random_choice(_AMOUNTS), _random_choice(_AMOUNTS))
        for line_no in range(1, 41)
    ]


_DELIVERED_LINES = list(
    itertools.chain.from_iterable(
        itertools.starmap(_make_delivery_lines, enumerate(_PATHS, start=1))
    )
)
FILING_LINES = [
    *_DELIVERED_LINES,
    *_DELIVERED_LINES[::7],
    (9, 1, _PATHS[4], LATE, "001", "3", "Receitas", "0", "1"),
]

_CLEAN_CSV = make_filing_csv(
    "001;Despesas;100.00", "002;Sinistros;-5", "001;Receitas;9", "004;Eventos;30"
)
_MESSY_CSV = BYTE_ORDER_MARK + make_filing_csv(
    '"450.00";" 001 ";"Despesas; ver ""nota""\r\n\r\ne anexo"',
    "",
    "12,50;003;despesa;surplus;fields",
    '"";"";"EVENTO"',
    "7",
    ";;",
    "Saldo Final;Reg Ans;descricao_conta",
    '1;002;despesa de 5" de tubo',
    header='\r\n"Saldo Final";" Reg Ans ";descricao_conta',
    ending="\r\n",
)

FILING_FILES = [
    ("a/2025/extraido/1T2025.csv", EARLY, _CLEAN_CSV),
    ("a/2025/extraido/2T2025.csv", LATE, _MESSY_CSV),
    ("a/2025/extraido/3T2025.TXT", LATE, _CLEAN_CSV.rstrip()),
    ("a/2025/extraidos antigos/2024/4T2024 cópia.csv", EARLY, _CLEAN_CSV),
    ("a/2025/extraido_1T2025.csv", EARLY, _CLEAN_CSV),
    ("a/2025/extraido/1T2025.xlsx", EARLY, b"PK\x03\x04\xff"),
    (
        "b/extraido/latin.csv",
        LATE,
        _CLEAN_CSV + "005;Despesas médicas;1\n".encode("latin-1"),
    ),
    ("b/extraido/empty.csv", EARLY, b""),
    ("b/extraido/mark only.csv", LATE, BYTE_ORDER_MARK),
    ("b/extraido/header only.csv", LATE, make_filing_csv()),
    ("b/extraido/no expenses.csv", EARLY, make_filing_csv("001;Receitas;9")),
    (
        "b/extraido/accent.csv",
        LATE,
        make_filing_csv("001;Despesas;1", header="REG_ANS;DESCRIÇÃO;VL_SALDO_FINAL"),
    ),
    (
        "b/extraido/twice.csv",
        LATE,
        make_filing_csv(
            "001;x;1;Evento;2", header="REG_ANS" + ";DESCRICAO;SALDO FINAL" * 2
        ),
    ),
    (
        "b/extraido/one field.csv",
        LATE,
        make_filing_csv("despesa", header="reg_ans descricao vl_saldo_final"),
    ),
    (
        "b/2023/extraido/1T2023.csv",
        LATE,
        make_filing_csv(*(f"00{n % 7};Despesa {n};{n}.25" for n in range(4500))),
    ),
]

_UNCOMPRESSED_ZIP = make_zip_archive(
    ("1T2025.csv", _CLEAN_CSV), ("leiame.txt", b"checksum"), method=zipfile.ZIP_STORED
)

FILING_ARCHIVES = [
    (
        "a/2025/1T2025.zip",
        EARLY,
        make_zip_archive(("1T2025.csv", b"replaced"), ("./1T2025.csv", _CLEAN_CSV)),
    ),
    (
        "a/2025/2T2025.zip",
        EARLY,
        make_zip_archive(
            ("dados/", b""), ("dados//2T2025.csv", _MESSY_CSV), ("capa.pdf", b"\xff")
        ),
    ),
    (
        "a/2025/2T2025_v2.zip",
        LATE,
        make_zip_archive(
            ("dados/2T2025.csv", _CLEAN_CSV), ("../../3T2025 revisão.csv", _CLEAN_CSV)
        ),
    ),
    ("a/2025/3T2025.zip", LATE, _UNCOMPRESSED_ZIP.replace(b"checksum", b"CHECKSUM")),
    (
        "a/2024/4T2024.zip",
        LATE,
        make_zip_archive(
            ("4T2024.csv", _CLEAN_CSV), ("a.TXT", b"\n\r\na\rb\r"), ("b.txt", b"")
        ),
    ),
    (
        "a/2024/3T2024.zip",
        LATE,
        make_zip_archive(
            ("3T2024.csv", "é".encode("latin-1")), ("3T2024.csv", _MESSY_CSV)
        ),
    ),
    ("b/2025/1T2025.zip", LATE, _UNCOMPRESSED_ZIP[:-30]),
    ("b/2025/2T2025.zip", LATE, make_zip_archive()),
    ("b/2025/3T2025.zip", LATE, b"<html>404</html>"),
    ("b/2025/4T2025.zip", LATE, b""),
    ("loose.zip", LATE, _UNCOMPRESSED_ZIP),
]

_A = "https://a.example/pub/"
_B = "https://b.example/pub/"
_START_PAGE_A = """<!-- <a href="demonstracoes_velhas/">x</a> --><script>s = '<a href="demonstracoes_js/">x</a>'</script>
    <a name="topo">Topo</a><a href="avisos/">Demonstrações</a>
    <A title="a > b" data-href="x" HREF=contas/ ><b> DEMON </b>&nbsp;stracoes</A><a href="demonstracoes/">2</a>"""
_YEAR_PAGE_A = anchors(
    "1T2025.zip",
    "2T2025.zip",
    "2T2025_v2.zip",
    "3T2025.zip",
    "4T2025.ZIP",
    "4T2025.zip?x=1&amp;y",
    "../",
    "#topo",
)
_NESTED_URLS = [f"{_A}avisos/{'n/' * level}" for level in range(11)]

LISTING_PAGES = [
    (90, "a", _A, True, EARLY, anchors("demonstracoes_velhas/", "0T2000.zip")),
    (1, "a", _A, True, LATE, _START_PAGE_A),
    (
        2,
        "a",
        f"{_A}contas/",
        False,
        LATE,
        anchors("2024/", "2025/", "20251/") + '<a href="x/">2025</a>',
    ),
    (3, "a", f"{_A}contas/2025/", False, LATE, _YEAR_PAGE_A),
    (91, "a", f"{_A}contas/2025/", False, EARLY, anchors("1T2025.zip", "./1T2025.zip")),
    (
        4,
        "a",
        f"{_A}contas/2024/",
        False,
        LATE,
        anchors("4T2024.zip", "4T2024.zip", "http://[bad/1T2024.zip"),
    ),
    (5, "b", _B, True, LATE, anchors("Demonstracoes/")),
    (6, "b", f"{_B}Demonstracoes/", False, LATE, anchors("2025/", f"{_A}#topo")),
    (
        7,
        "b",
        f"{_B}Demonstracoes/2025/",
        False,
        LATE,
        anchors("2T2025.zip", "5T2025.zip", "2T2025.zip"),
    ),
    (
        8,
        "c",
        "https://c.example/",
        True,
        LATE,
        f'<a href="{_A}contas/">demonstracoes</a>',
    ),
    (9, "d", "https://d.example/", True, LATE, anchors("demonstracoes/")),
    (10, "d", "https://d.example/", True, LATE, None),
    (11, "e", "https://e.example/", True, LATE, anchors("demonstracoes/")),
    (
        12,
        "e",
        "https://e.example/demonstracoes/",
        False,
        LATE,
        anchors("2025/", "2026/"),
    ),
    (
        13,
        "e",
        "https://e.example/demonstracoes/2025/",
        False,
        LATE,
        anchors("4T2025.zip"),
    ),
    (14, "e", "https://e.example/demonstracoes/2026/", False, LATE, ""),
    (15, "e", "https://e.example/solta/", False, LATE, anchors("../", "", "1999")),
    *(
        (20 + level, "a", url, False, LATE, anchors("n/#fim", "../"))
        for level, url in enumerate(_NESTED_URLS)
    ),
]

REGISTRY_HEADER = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;Logradouro;Numero;Complemento;Bairro;Cidade;UF"


def make_registry_csv(*records: str, header: str = REGISTRY_HEADER) -> bytes:
    return (
        make_filing_csv(*records, header=header, ending="\r\n")
        .decode()
        .encode("latin-1")
    )


_FIRST_DAY = date(2026, 1, 12)
_LAST_DAY = date(2026, 3, 9)

REGISTRY_FILES = [
    (
        1,
        _FIRST_DAY,
        make_registry_csv(
            "001;11111111000111;Alfa Antiga;;Cooperativa;;;;;;SP",
            "020;1;Passageira",
            ";2;Sem Chave",
        ),
    ),
    (
        2,
        _LAST_DAY,
        make_registry_csv(
            " 001;11111111000111;Alfa Saúde;Alfa;Cooperativa;;;;;;SP;Ativa;",
            "",
            ";3;Sem Chave",
        ),
    ),
    (
        3,
        _LAST_DAY,
        make_registry_csv(
            *['004;44444444000144;"Delta ""Plan"";\nSul";;Cooperativa;;;;;;MG'] * 2
        ),
    ),
    (
        4,
        _LAST_DAY,
        make_registry_csv(
            "RJ;;Beta;Grupo;002;XX",
            header="UF;CNPJ;Razao_Social;Modalidade;REGISTRO_OPERADORA;UF",
        ),
    ),
    (
        5,
        _LAST_DAY,
        make_registry_csv(
            "003;333;Gama", header="REGISTRO_OPERADORA;CNPJ;razao_social"
        ),
    ),
    (
        6,
        _LAST_DAY,
        make_filing_csv(
            "021;4;Saúde em UTF-8;;Grupo;;;;;;PR",
            f"{NO_BREAK_SPACE};5;Vazia",
            header=REGISTRY_HEADER,
        ),
    ),
    (7, _LAST_DAY, b""),
]

_REQUESTED_TAX_IDS = [
    "11111111000111",
    "11.111.111/0001-11",
    " 333",
    "333",
    "55555555000155",
    "00000000000000",
    "",
    None,
]
COMPANY_REQUESTS = [
    (request_id, LATE, tax_id)
    for request_id, tax_id in enumerate(
        [
            *_REQUESTED_TAX_IDS,
            *_REQUESTED_TAX_IDS,
            "10101010000110",
            "44444444000144",
            "404",
        ]
    )
    for _ in range(1 + request_id % 3)
]

_SEARCHES = [
    *(
        (text, None, None)
        for text in (
            None,
            "",
            "ALFA",
            "alfa",
            "SAÚDE",
            "saude",
            "nan",
            "333",
            ".",
            "%_",
            " ",
        )
    ),
    *(
        (text, 1, 5)
        for text in (
            "^del.a plan$",
            "sa[uú]de|gama",
            "(em",
            "[a",
            "*x",
            "sul\\\\leste",
            "'",
            "^$",
        )
    ),
    *(
        (None, page_no, page_size)
        for page_no, page_size in ((2, 4), (4, 4), (9, 4), (0, 4), (1, 0), (1, 101))
    ),
    ("a", 2_000_000_000, 100),
]
SEARCH_REQUESTS = [(search_id, *search) for search_id, search in enumerate(_SEARCHES)]

TABLES = {
    "registry": REGISTRY,
    "ledger_lines": LEDGER_LINES,
    "filing_lines": FILING_LINES,
    "filing_files": FILING_FILES,
    "filing_archives": FILING_ARCHIVES,
    "listing_pages": LISTING_PAGES,
    "registry_files": REGISTRY_FILES,
    "company_requests": COMPANY_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}
