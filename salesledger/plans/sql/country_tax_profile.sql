WITH {{tax_profile}}
SELECT country_region_code, mean_tax_rate, perc_provinces_w_tax FROM tax_profile
