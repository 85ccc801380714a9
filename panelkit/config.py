"""Source column names and the fixed dictionaries of the farm panel.

Operators know nothing about farms; everything domain-specific lives here, so a caller can pass other
mappings to the same stages.
"""

from __future__ import annotations

TABLES = (
    "inspections",
    "farm_structure",
    "nutrient_flows",
    "milk_deliveries",
    "land_area",
    "crop_areas",
    "animals_yearround",
    "animals_summering",
)

DEFAULT_MIN_YEAR = 2019
DEFAULT_THEME = "Tierschutz"
DEFAULT_PREDICTORS = (
    "result", "previous", "type", "canton", "zone", "LN", "organic", "milk", "grassArea", "cattle",
)
DEFAULT_FRACTION = 0.8
DEFAULT_SEED = 42

# Raw inspection columns.
INSPECTION_COLUMNS = (
    "agis_nummer", "kontrolldatum", "type", "v_theme", "current_percent_fail", "previous_percent_fail",
)

# Farm register: source column -> panel name, for the ten categories and five number-text measures.
STRUCTURE_CATEGORIES = {
    "betriebsform_neu": "farmType",
    "legal_form": "legalForm",
    "kanton": "canton",
    "zone_neu": "zone",
    "hat_dz": "DZ",
    "hat_sb": "SB",
    "nachweis_erfuellt": "proofMet",
    "hat_biobeitraege": "organic",
    "erhebungsnorm_erfuellt": "surveyStdMet",
}
STRUCTURE_MEASURES = {"ha_ln": "LN", "sak": "SAK", "gve_total": "GVE"}
STRUCTURE_YEARS = {"jahrgang_bl": "farmerBirthYear", "gruendungsjahr": "foundingYear"}
STRUCTURE_FLAGS = ("hat_strukturen", "hat_strukturen_im_soemmerungsgebiet")
STRUCTURE_OUTPUT = (
    "farmType", "legalForm", "canton", "zone", "LN", "SAK", "GVE", "DZ", "SB", "proofMet", "organic",
    "surveyStdMet", "farmerBirthYear", "foundingYear", "structures",
)
STRUCTURE_CATEGORY_OUTPUT = (
    "farmType", "legalForm", "canton", "zone", "DZ", "SB", "proofMet", "organic", "surveyStdMet", "structures",
)

# Nutrient flows: source column -> panel name (manure "hof", recycled fertiliser "rec").
NUTRIENT_MEASURES = {
    "hofduenger_anz_lieferungen_tot": "hofDeliv",
    "hofduenger_bilan_kg_nges": "hofNtot",
    "hofduenger_bilan_kg_nverf": "hofNeff",
    "hofduenger_bilan_kg_p205": "hofP205",
    "hofduenger_bilan_kg_k2o": "hofK2O",
    "hofduenger_bilan_kg_mg": "hofMg",
    "recyclingduenger_anz_lieferungen_tot": "recDeliv",
    "recyclingduenger_bilan_kg_nges": "recNtot",
    "recyclingduenger_bilan_kg_nverf": "recNeff",
    "recyclingduenger_bilan_kg_p205": "recP205",
    "recyclingduenger_bilan_kg_k2o": "recK2O",
    "recyclingduenger_bilan_kg_mg": "recMg",
}

# Land area: source column -> panel name; the listed extra columns must exist and are dropped.
AREA_SHARES = {
    "baeume": "trees",
    "flaechen_ausserhalb_der_ln": "nonLNarea",
    "flaechen_mit_dauerkulturen": "perennialCropsArea",
    "flaechen_mit_kulturen_in_ganzjaehrig_geschuetztem_anbau": "protectedCropsArea",
    "gruenflaeche": "grassArea",
    "offene_ackerflaeche": "openArableArea",
    "weitere_flaechen_innerhalb_der_ln": "otherLNarea",
}
AREA_DROPPED = ("kanton", "zone", "total", "andere_elemente")

# Crop groups: German group name in the extract -> English column name, in output column order.
CROP_GROUPS = {
    "Dauerkulturen": "perennials",
    "Andere Elemente": "elements",
    "Brotgetreide": "breadCereals",
    "Dauergrünflächen": "perennialGrassland",
    "Flächen ausserhalb der LN": "nonAgArea",
    "Kartoffeln": "potatos",
    "Ölsaaten": "oilseeds",
    "Silomais": "siloMaize",
    "Weitere Flächen innerhalb der LN": "otherAgArea",
    "BFF Elemente": "BFFelements",
    "Futtergetreide": "fodderCereals",
    "Körnerleguminosen": "legumes",
    "Körnermais": "grainMaize",
    "Kunstwiesen": "artificialGrassland",
    "Zuckerrüben": "sugarBeets",
    "Kulturen in ganzjährig geschütztem Anbau": "protectedCrops",
    "Spezialkulturen": "specialCrops",
    "Saat- und Pflanzgut": "seedMaterials",
    "Übrige offene Ackerfläche": "otherArea",
    "Nachwachsende Rohstoffe": "renewals",
    "Futterrüben": "fodderBeets",
    "Flächen im Sömmerungsgebiet": "alps",
}

# Livestock extracts: source column -> panel name.
ANIMAL_SHARES = {
    "andere_raufutter_verzehrende_nutztiere": "roughage",
    "andere_tiere": "other_animals",
    "hobbytierhaltung_liebhabertiere": "hobby_pets",
    "kaninchengattung": "rabbits",
    "nutzgefluegel": "poultry",
    "pferdegattung": "horses",
    "rindergattung_und_wasserbueffel": "cattle",
    "schafgattung": "sheep",
    "schweinegattung": "pigs",
    "uebriges_gefluegel": "other_poultry",
    "ziegengattung": "goats",
}

# Columns every extract must carry for the panel jobs, by exact name.
REQUIRED_COLUMNS = {
    "inspections": INSPECTION_COLUMNS,
    "farm_structure": ("bbs_id", "kt_id_b", "jahr", *STRUCTURE_CATEGORIES, *STRUCTURE_MEASURES,
                       *STRUCTURE_YEARS, *STRUCTURE_FLAGS),
    "nutrient_flows": ("kt_id_b", "jahr", *NUTRIENT_MEASURES),
    "milk_deliveries": ("bbs_id", "jahr", "milch_kg"),
    "land_area": ("bbs_id", "jahr", *AREA_DROPPED, *AREA_SHARES),
    "crop_areas": ("bbs_id", "jahr", "kultur", "ha"),
    "animals_yearround": ("bbs_id", "jahr", *ANIMAL_SHARES),
    "animals_summering": ("bbs_id", "jahr", *ANIMAL_SHARES),
}

# Number-text columns of each extract, checked by the unparseable-values report.
NUMBER_TEXT_COLUMNS = {
    "farm_structure": ("ha_ln", "sak", "gve_total", "jahrgang_bl", "gruendungsjahr"),
    "milk_deliveries": ("milch_kg",),
    "crop_areas": ("ha",),
    "animals_yearround": tuple(ANIMAL_SHARES),
    "animals_summering": tuple(ANIMAL_SHARES),
}
