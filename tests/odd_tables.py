"""Synthetic source tables with a high rate of nulls, ties, duplicates and malformed values."""

import csv
import io
import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bateia.schemas import BRONZE_SCHEMA, LINE_SCHEMA, SALE_COLUMNS, SOURCE_SCHEMA
from tests.support import make_arrow_table

STATES = {"São Paulo": "SP", "Pará": "PA", "Paraná": "PR", "Território": "TER"}
CATEGORIES = {
    "Notebook": "Informática",
    "Fogão": "Casa",
    'TV 55", preta': "Eletrônicos",
    "Nunca vendido": "Casa",
}

_DAYS = [
    date(2023, 1, 1),
    date(2023, 1, 31),
    date(2023, 2, 1),
    date(2023, 3, 3),
    date(2023, 12, 31),
]
_DAYS += [
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 19),
    date(2024, 2, 20),
    date(2024, 2, 29),
]
_DAYS += [date(2024, 3, day) for day in (1, 13, 14, 20, 21, 22)]
_EDGE_CASE_DATES = [
    (2023, 2, 29),
    (24, 1, 1),
    (2024, None, 3),
    (None, 2024, 2),
    (None, None, None),
    (2024, 1, None),
]
_EDGE_CASE_DATES += [
    (1900, 1, 1),
    (2099, 12, 31),
    (2024, -1, 1),
    (2024, 13, 1),
    (12024, 1, 1),
    (2**40, 1, 1),
    (2024, 1, 0),
]

_CHOICES = {
    "horario": [
        "00:00:00",
        "10:00:00",
        "10:00:00",
        "23:59:59",
        "24:00:00",
        "9:05:03",
        "10:00:00 ",
        "",
        None,
    ],
    "canal_venda": ["Site", "Site", "Loja", "site", "", None],
    "origem_venda": ["Busca", "Vitrine", None],
    "categoria_produto": ["Casa", "Informática", "casa", "", None, None],
    "preco_unitario": [10.0, 10.0, 19.9, 0.1, 33.335, 0.0, -5.0, 999.99, None],
    "quantidade": [1, 1, 2, 3, 0, -1, 2**31 - 1, 2**31, None],
    "metodo_pagamento": ["Boleto", "Cartão", None],
    "genero_cliente": ["F", "M", "", None],
    "idade_cliente": [0, 1, 29, 30, 120, 121, -1, 2**32, None],
    "uf_cliente": [
        *STATES,
        "São Paulo",
        "SP",
        " pará ",
        unicodedata.normalize("NFD", "Paraná"),
        "Atlântida",
        "",
        None,
    ],
    "regiao_cliente": ["Sul", "Norte", "SUL", None],
    "avaliacao": [1, 3, 5, 0, 10, 2**40, None],
}
_PRODUCTS = [
    (1, "Notebook"),
    (1, "notebook"),
    (2, "notebook"),
    (2, "Laptop"),
    (3, "Laptop"),
    (4, "Fogão"),
]
_PRODUCTS += [
    (5, 'TV 55", preta'),
    (6, " "),
    (7, ""),
    (8, None),
    (None, "Fogão"),
    (9, "Barra \\ invertida"),
]
_NAMES = [
    "Ana",
    " ANA ",
    "Érica",
    "érica",
    "Erica",
    "Bia",
    "Caio",
    "Davi",
    "Edu",
    "Flor",
    "Gil",
    " ",
    None,
]
_CITIES = ["Santos", "santos ", *(f"Cidade {i}" for i in range(60)), "", None]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    bronze_rows = _generate_sales(rng, 600)
    bronze_rows += [
        {**dict.fromkeys(SALE_COLUMNS), "recebido_em": datetime(2024, 3, 1)}
    ] * 2
    tables = {
        "vendas_bronze": make_arrow_table(bronze_rows, BRONZE_SCHEMA),
        "vendas_drift": _make_drifted_table(rng, _generate_sales(rng, 80)),
        "vendas_csv": _lines(
            rng,
            [_make_csv_line(rng, row) for row in _generate_sales(rng, 150)],
            _CSV_EDGE_CASES,
        ),
        "vendas_json": _lines(
            rng,
            [_make_json_line(rng, row) for row in _generate_sales(rng, 150)],
            _JSON_EDGE_CASES,
        ),
        "estados": pa.table({"nome": list(STATES), "sigla": list(STATES.values())}),
        "produtos_categorias": pa.table(
            {"produto": list(CATEGORIES), "categoria": list(CATEGORIES.values())}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)


def _generate_sales(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        day = rng.choice(_DAYS)
        date_parts = (
            rng.choice(_EDGE_CASE_DATES)
            if rng.random() < 0.15
            else (day.year, day.month, day.day)
        )
        row = {name: rng.choice(values) for name, values in _CHOICES.items()}
        row.update(zip(("ano", "mes", "dia"), date_parts))
        row.update(zip(("id_produto", "produto"), rng.choice(_PRODUCTS)))
        row["id_venda"] = rng.choice(
            [1, None, *(rng.randrange(2, 120) for _ in range(4))]
        )
        row["id_cliente"] = rng.choice(
            [1, None, *(rng.randrange(-3, 150) for _ in range(4))]
        )
        row["nome_cliente"], row["cidade_cliente"] = rng.choice(_NAMES), rng.choice(
            _CITIES
        )
        arrival_offset_hours = rng.choice([-30, 10, 11, 25, 26, 48, 58, 59, 900])
        row["recebido_em"] = datetime(day.year, day.month, day.day) + timedelta(
            hours=arrival_offset_hours
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(
                {
                    **row,
                    "recebido_em": row["recebido_em"]
                    + timedelta(days=rng.choice([0, 1, 200])),
                }
            )
    return rows


def _make_drifted_table(rng: random.Random, sales: list[dict]) -> pa.Table:
    quantities = [
        "2",
        " 2 ",
        "002",
        "+3",
        "-1",
        "2 un",
        "1.5",
        "1e1",
        "dois",
        "",
        "2147483648",
        "\t2",
        None,
    ]
    prices = [
        "59.90",
        "59.90 ",
        "+.5",
        "7.",
        "59,90",
        "R$ 59.90",
        "1e2",
        "NaN",
        "1.2.3",
        "",
        None,
    ]
    columns = {
        name: make_arrow_table(sales, BRONZE_SCHEMA)[name]
        for name in reversed(BRONZE_SCHEMA.names)
    }
    del columns["avaliacao"]
    for date_part in ("ano", "mes", "dia"):
        columns[date_part] = pa.array(
            [
                row[date_part] if (row[date_part] or 0) < 2**31 else None
                for row in sales
            ],
            pa.int32(),
        )
    columns["quantidade"] = pa.array([rng.choice(quantities) for _ in sales])
    columns["preco_unitario"] = pa.array([rng.choice(prices) for _ in sales])
    columns["cupom"] = pa.array([rng.choice(["DEZ", "", None]) for _ in sales])
    columns["valor_frete"] = pa.array([rng.choice([0.0, 12.5, None]) for _ in sales])
    return pa.table(columns)


_CSV_EDGE_CASES = [
    "",
    " ",
    ",".join(SOURCE_SCHEMA.names),
    "," * 20,
    "," * 21,
    '"',
    "1.5" + "," * 20,
    "9" * 20 + "," * 20,
]
_JSON_EDGE_CASES = [
    "",
    " ",
    "{}",
    "null",
    "[]",
    "[{}]",
    "erro",
    '{"Ano":"2024"}',
    '{"Ano":1.0}',
    '{"Produto":5}',
]
_JSON_EDGE_CASES += [
    '{"Entrega":{"Ano":"x"},"Itens":[1],"Presente":true}',
    '{"ano":"x"}',
    "{} {}",
    '{"Ano":1}x',
]


def _make_csv_line(rng: random.Random, row: dict) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[name] for name in SALE_COLUMNS
    )
    return buffer.getvalue()


def _make_json_line(rng: random.Random, row: dict) -> str:
    fields = [
        (key, row[name])
        for key, name in zip(SOURCE_SCHEMA.names, SALE_COLUMNS)
        if rng.random() < 0.95
    ]
    rng.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)


def _lines(rng: random.Random, lines: list[str], edge_cases: list[str]) -> pa.Table:
    lines = [
        line[: rng.randrange(len(line))] if rng.random() < 0.15 else line
        for line in lines
    ] + edge_cases
    rows = []
    for line_id, line in enumerate(lines):
        received_at = datetime(2024, 1, 20) + timedelta(days=5 * (line_id // 20))
        rows.append(
            {
                "id_linha": line_id,
                "arquivo": f"envio_{line_id // 20}",
                "recebido_em": received_at,
                "linha": line,
            }
        )
    rows.append(
        {
            "id_linha": len(rows),
            "arquivo": "vazio",
            "recebido_em": datetime(2024, 3, 1),
            "linha": "",
        }
    )
    return make_arrow_table(rows, LINE_SCHEMA)
