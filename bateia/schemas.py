"""Schemas and column names for the source files and the tables that downstream consumers rely on."""

import unicodedata

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def column_name(source_name: str) -> str:
    """Normalize a source column name by trimming whitespace, lowercasing and removing accents."""
    decomposed = unicodedata.normalize("NFD", source_name.strip().lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def _build_schema(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The 21 fields of an order line, named and ordered as in uploaded CSV and JSON files.
SOURCE_SCHEMA = _build_schema(
    ID_venda=LongType(),
    Ano=LongType(),
    Mês=LongType(),
    Dia=LongType(),
    Horario=StringType(),
    Canal_venda=StringType(),
    Origem_venda=StringType(),
    ID_produto=LongType(),
    Produto=StringType(),
    Categoria_produto=StringType(),
    Preco_unitario=DoubleType(),
    Quantidade=LongType(),
    Metodo_pagamento=StringType(),
    ID_cliente=LongType(),
    Nome_cliente=StringType(),
    Genero_cliente=StringType(),
    Idade_cliente=LongType(),
    Cidade_cliente=StringType(),
    UF_cliente=StringType(),
    Regiao_cliente=StringType(),
    Avaliacao=LongType(),
)

# The same fields with normalized column names.
SALE_SCHEMA = StructType(
    [StructField(column_name(field.name), field.dataType) for field in SOURCE_SCHEMA]
)
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

# Arrival timestamp of the row's source file, in UTC.
RECEIVED_AT = "recebido_em"

BRONZE_SCHEMA = StructType([*SALE_SCHEMA, StructField(RECEIVED_AT, TimestampNTZType())])

# One line of an uploaded text file: line number, source file, arrival timestamp and raw text.
LINE_SCHEMA = _build_schema(
    id_linha=LongType(),
    arquivo=StringType(),
    recebido_em=TimestampNTZType(),
    linha=StringType(),
)

# The Silver schema contract: 19 columns guaranteed to downstream consumers.
SILVER_SCHEMA = _build_schema(
    id_venda=LongType(),
    data=DateType(),
    horario=TimestampType(),
    canal_venda=StringType(),
    origem_venda=StringType(),
    id_produto=LongType(),
    produto=StringType(),
    categoria_produto=StringType(),
    preco_unitario=DoubleType(),
    quantidade=IntegerType(),
    metodo_pagamento=StringType(),
    id_cliente=LongType(),
    nome_cliente=StringType(),
    genero_cliente=StringType(),
    idade_cliente=IntegerType(),
    cidade_cliente=StringType(),
    uf_cliente=StringType(),
    regiao_cliente=StringType(),
    avaliacao=IntegerType(),
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)

GOLD_KEYS = ("data", "categoria_produto", "produto")
GOLD_MEASURES = ("total_itens_vendidos", "faturamento_total", "qtd_pedidos")
GOLD_COLUMNS = GOLD_KEYS + GOLD_MEASURES
