-- Client columns grouped into named, renamed structs.
SELECT client_id,
       {'sex': sex, 'birthdate': fulldate, 'age': age, 'social': social,
        'name': {'firstName': first, 'middleName': middle, 'lastName': last}} AS personal,
       {'phone': phone, 'email': email} AS contact,
       {'address_1': address_1, 'address_2': address_2, 'city': city, 'state': state,
        'zipcode': zipcode, 'district_id': district_id} AS address
FROM bank_clients
