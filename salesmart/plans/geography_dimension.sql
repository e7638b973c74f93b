-- The city list under the dimension's names.
FROM (SELECT id, cityname, countryname, regionname FROM geo_cities)
    AS cities(geography_key, city_name, country_name, region_name)
