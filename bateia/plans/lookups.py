"""State and category lookups used in cleaning, with defaults for when no lookup table is provided."""

from dataclasses import dataclass, field

from bateia.operators.lookups import Lookup

# Two-letter codes for Brazil's 26 states and the Federal District, keyed by name.
STATE_CODES = {
    "Acre": "AC",
    "Alagoas": "AL",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Bahia": "BA",
    "Ceará": "CE",
    "Distrito Federal": "DF",
    "Espírito Santo": "ES",
    "Goiás": "GO",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Mato Grosso do Sul": "MS",
    "Minas Gerais": "MG",
    "Pará": "PA",
    "Paraíba": "PB",
    "Paraná": "PR",
    "Pernambuco": "PE",
    "Piauí": "PI",
    "Rio de Janeiro": "RJ",
    "Rio Grande do Norte": "RN",
    "Rio Grande do Sul": "RS",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Santa Catarina": "SC",
    "São Paulo": "SP",
    "Sergipe": "SE",
    "Tocantins": "TO",
}

# The default product catalogue, keyed by category.
PRODUCTS_BY_CATEGORY = {
    "Eletrodomésticos": (
        "Aspirador de pó",
        "Batedeira",
        "Cafeteira",
        "Cafeteira expresso",
        "Chuveiro elétrico",
        "Ferro de passar roupa",
        "Forno elétrico",
        "Frigobar",
        "Fritadeira elétrica",
        "Geladeira",
        "Liquidificador",
        "Máquina de café",
        "Máquina de lavar roupa",
        "Micro-ondas",
        "Panela elétrica",
        "Secador de cabelo",
        "Ventilador de coluna",
        "Ventilador de mesa",
        "Ventilador de teto",
    ),
    "Eletrônicos": (
        "Aparelho de som",
        "Câmera de segurança",
        "Câmera digital",
        "Fone de ouvido",
        "Impressora",
        "Notebook",
        "Relógio inteligente",
        'Smart TV 55"',
        "Smartphone",
        "Tablet",
        "TV Box",
    ),
}
PRODUCT_CATEGORIES = {
    product: category
    for category, products in PRODUCTS_BY_CATEGORY.items()
    for product in products
}


@dataclass(frozen=True)
class Lookups:
    """Lookups from state name to code and product name to category. Each is a dictionary or a two-column table."""

    states: Lookup = field(default_factory=STATE_CODES.copy)
    categories: Lookup = field(default_factory=PRODUCT_CATEGORIES.copy)
