-- How a null is spelt inside a hash key.
'_dbt_utils_surrogate_key_null_'
