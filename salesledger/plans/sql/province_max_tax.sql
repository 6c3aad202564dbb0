WITH {{tax_profile}}
SELECT state_province_id, country_region_code, max_tax_rate FROM province_max
