-- uses: city_maxima
SELECT * FROM city_maxima
